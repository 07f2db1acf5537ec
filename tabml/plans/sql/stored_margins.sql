-- Margins of `customers` (rows of customer_snapshots with coerced charges and an id `rid`) by every registered model.
widths AS (
  SELECT *, CASE WHEN kind = 'one_hot' THEN len(levels) - 1 ELSE 1 END AS width FROM run_transforms
), parts AS (
  SELECT *, sum(width) OVER (PARTITION BY run_id ORDER BY position) - width AS before, sum(width) OVER (PARTITION BY run_id) AS total FROM widths
), weighted AS (
  SELECT v.name, v.version, v.coefficients, v.intercept, p.*
  FROM model_versions v JOIN parts p ON p.run_id = v.run_id AND p.total = len(v.coefficients)
  WHERE v.intercept IS NOT NULL
), texts AS (
  SELECT rid, column_name, v
  FROM (SELECT * REPLACE (CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen) FROM customers)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    gender, SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
    DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod))
), numbers AS (
  SELECT rid, column_name, x
  FROM (SELECT rid, CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges, total_charges AS TotalCharges FROM customers)
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (tenure, MonthlyCharges, TotalCharges))
), effects AS (
  SELECT rid, name, version, intercept, column_name, position, v IS NULL AS missing,
         CASE WHEN kind = 'one_hot' THEN CASE WHEN list_position(levels, v) BETWEEN 1 AND len(levels) - 1
                                              THEN coefficients[CAST(before AS INTEGER) + list_position(levels, v)] ELSE 0 END
              ELSE coefficients[CAST(before AS INTEGER) + 1]
                   * CASE WHEN list_position(levels, v) >= 1 THEN list_position(levels, v) - 1 ELSE len(levels) END END AS effect
  FROM texts JOIN weighted USING (column_name)
  UNION ALL
  SELECT rid, name, version, intercept, column_name, position, x IS NULL OR NOT isfinite(x),
         coefficients[CAST(before AS INTEGER) + 1] * CASE WHEN std = 0 THEN 0 ELSE (x - mean) / std END
  FROM numbers JOIN weighted USING (column_name)
), margins AS (
  SELECT rid, name, version, round(any_value(intercept) + sum(effect), 9) AS margin
  FROM effects GROUP BY rid, name, version HAVING NOT bool_or(missing)
)
