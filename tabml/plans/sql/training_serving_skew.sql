WITH __KEPT__, customers AS (
  SELECT *, row_number() OVER () AS rid FROM coerced WHERE extract_date = (SELECT last_day FROM days)
), __MARGINS__, __MODELS__, parts_used AS (
  SELECT w.* FROM weighted w JOIN models m ON m.name = w.name AND m.version = w.version WHERE w.name = 'churn_log_reg'
), whole AS (
  SELECT rid FROM margins JOIN models m USING (name, version) WHERE name = 'churn_log_reg'
), slot_names AS (
  SELECT CAST(before + i AS INTEGER) AS slot, column_name FROM (SELECT *, unnest(range(CAST(width AS BIGINT))) AS i FROM parts_used)
), base AS (
  SELECT CAST(before + i AS INTEGER) AS column_name,
         CASE WHEN kind = 'one_hot' THEN CASE WHEN list_position(levels, v) = i + 1 THEN 1.0 ELSE 0.0 END
              WHEN list_position(levels, v) >= 1 THEN list_position(levels, v) - 1 ELSE len(levels) END::DOUBLE AS x
  FROM (SELECT t.rid, t.v, p.*, unnest(range(CAST(p.width AS BIGINT))) AS i FROM texts t JOIN parts_used p USING (column_name) JOIN whole USING (rid))
  UNION ALL
  SELECT CAST(before AS INTEGER), CASE WHEN std = 0 THEN 0 ELSE (x - mean) / std END
  FROM numbers JOIN parts_used USING (column_name) JOIN whole USING (rid)
), cur AS (
  SELECT 0 AS grp, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS column_name, unnest(r) AS x
  FROM (SELECT unnest(features) AS r FROM validated WHERE status = 'ok' AND model_name = 'churn_log_reg')
), __BINS__
SELECT s.slot, s.column_name, CAST(sum(ne) AS BIGINT) AS n_baseline, CAST(sum(na) AS BIGINT) AS n_current,
       CAST(any_value(n_out_of_range) AS BIGINT) AS n_out_of_range, any_value(p.psi) AS psi
FROM slot_names s JOIN h ON h.column_name = s.slot JOIN psi_smoothed p ON p.column_name = s.slot
GROUP BY s.slot, s.column_name
