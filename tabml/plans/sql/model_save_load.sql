SELECT name, version, CAST(len(coefficients) AS INTEGER) AS n_coefficients, coefficients, intercept
FROM model_versions WHERE coefficients IS NOT NULL
