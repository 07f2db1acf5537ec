WITH __KEPT__, customers AS (
  SELECT *, row_number() OVER () AS rid FROM coerced WHERE extract_date = (SELECT last_day FROM days)
), __MARGINS__, live AS (
  SELECT name, version FROM model_versions WHERE name = 'churn_log_reg' AND tags['stage'] = 'Production'
  ORDER BY CAST(version AS BIGINT) DESC LIMIT 1
), own AS (
  SELECT rid, margin, CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM margins JOIN live USING (name, version) JOIN customers USING (rid)
), layout AS (
  SELECT DISTINCT column_name, position FROM run_transforms WHERE kind <> 'scaled'
), tagged AS (
  SELECT t.rid, t.column_name, t.v, l.position FROM texts t JOIN layout l USING (column_name)
), segments AS (
  SELECT rid, NULL AS c1, NULL AS v1, NULL AS c2, NULL AS v2 FROM own
  UNION ALL SELECT rid, column_name, v, NULL, NULL FROM tagged
  UNION ALL SELECT a.rid, a.column_name, a.v, b.column_name, b.v FROM tagged a JOIN tagged b ON a.rid = b.rid AND a.position < b.position
), scored AS (
  SELECT {'c1': c1, 'v1': v1, 'c2': c2, 'v2': v2} AS grp, margin AS score, label FROM segments JOIN own USING (rid)
), __AREAS__, means AS (
  SELECT grp, avg(1 / (1 + exp(-score))) AS mean_probability FROM scored GROUP BY grp
)
SELECT a.grp.c1 AS column_1, a.grp.v1 AS value_1, a.grp.c2 AS column_2, a.grp.v2 AS value_2, n, n_pos, mean_probability, auc_roc
FROM areas a JOIN means m ON a.grp IS NOT DISTINCT FROM m.grp
