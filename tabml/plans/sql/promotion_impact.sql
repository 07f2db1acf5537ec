WITH moments AS (
  SELECT DISTINCT name, changed_at AS t FROM stage_changes
), state AS (
  SELECT m.name, m.t, c.version, arg_max(coalesce(c.stage, ''), c.changed_at) AS stage
  FROM moments m JOIN stage_changes c ON c.name = m.name AND c.changed_at <= m.t
  GROUP BY m.name, m.t, c.version
), live AS (
  SELECT name, t, arg_max(version, CAST(version AS BIGINT)) FILTER (WHERE stage = 'Production') AS version
  FROM state GROUP BY name, t
), steps AS (
  SELECT name, t AS switched_at, lag(version) OVER (PARTITION BY name ORDER BY t) AS old_version, version AS new_version FROM live
), switches AS (
  SELECT s.*, o.coefficients AS co, o.intercept AS io, n.coefficients AS cn, n.intercept AS i_n
  FROM steps s
  LEFT JOIN model_versions o ON o.name = s.name AND o.version = s.old_version
  LEFT JOIN model_versions n ON n.name = s.name AND n.version = s.new_version
  WHERE old_version <> new_version
), request_rows AS (
  SELECT coalesce(model_name, 'churn_log_reg') AS name, unnest(features) AS r FROM score_requests
), finite_rows AS (
  SELECT name, r FROM request_rows
  WHERE r IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(r, lambda v: v IS NULL OR NOT isfinite(v))), false)
), scored AS (
  SELECT s.name, s.switched_at,
         1 / (1 + exp(-(io + list_sum(list_transform(list_zip(r, co), lambda z: z[1] * z[2]))))) AS p_old,
         1 / (1 + exp(-(i_n + list_sum(list_transform(list_zip(r, cn), lambda z: z[1] * z[2]))))) AS p_new
  FROM switches s JOIN finite_rows f ON f.name = s.name AND len(r) = len(co) AND len(r) = len(cn)
  WHERE io IS NOT NULL AND i_n IS NOT NULL
)
SELECT s.name, s.switched_at, s.old_version, s.new_version, count(p_old) AS n_rows,
       count(*) FILTER (WHERE p_old <= 0.5 AND p_new > 0.5) AS n_to_churn,
       count(*) FILTER (WHERE p_old > 0.5 AND p_new <= 0.5) AS n_from_churn, avg(p_new - p_old) AS mean_change
FROM switches s LEFT JOIN scored c ON c.name = s.name AND c.switched_at = s.switched_at
GROUP BY s.name, s.switched_at, s.old_version, s.new_version
