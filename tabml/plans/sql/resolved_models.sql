-- Newest 'Production' version of every registered name, and each request's status.
prod AS (
  SELECT name, version, coefficients, intercept,
         row_number() OVER (PARTITION BY name ORDER BY TRY_CAST(version AS BIGINT) DESC) AS rn
  FROM model_versions WHERE tags['stage'] = 'Production'
), models AS (
  SELECT n.name, p.version, p.coefficients, p.intercept
  FROM (SELECT DISTINCT name FROM model_versions) n LEFT JOIN prod p ON p.name = n.name AND p.rn = 1
), validated AS (
  SELECT q.request_id, q.received_at, q.customer_id, q.features,
         coalesce(q.model_name, 'churn_log_reg') AS model_name,
         m.version AS model_version, m.coefficients, m.intercept,
         CAST(coalesce(len(q.features), 0) AS INTEGER) AS n_rows,
         CASE WHEN q.features IS NULL OR len(q.features) = 0 THEN 'empty'
              WHEN m.version IS NULL OR m.coefficients IS NULL THEN 'no_model'
              WHEN list_bool_or(list_transform(q.features,
                     lambda r: r IS NULL OR len(r) <> len(m.coefficients))) THEN 'bad_width'
              WHEN list_bool_or(list_transform(q.features,
                     lambda r: list_bool_or(list_transform(r, lambda v: v IS NULL OR NOT isfinite(v)))))
                THEN 'bad_value'
              ELSE 'ok' END AS status
  FROM score_requests q LEFT JOIN models m ON m.name = coalesce(q.model_name, 'churn_log_reg')
), scored AS (
  SELECT request_id, received_at, CAST(row_pos AS INTEGER) AS row_pos, customer_id, model_name,
         model_version, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
         CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
  FROM (
    SELECT *, intercept + list_sum(list_transform(list_zip(row, coefficients), lambda t: t[1] * t[2])) AS margin
    FROM (SELECT request_id, received_at, customer_id, model_name, model_version, coefficients, intercept,
                 unnest(features) AS row, generate_subscripts(features, 1) - 1 AS row_pos
          FROM validated WHERE status = 'ok')
  )
)
