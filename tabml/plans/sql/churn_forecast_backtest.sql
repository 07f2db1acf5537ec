WITH __KEPT__, customers AS (
  SELECT *, row_number() OVER () AS rid
  FROM (SELECT * FROM coerced QUALIFY row_number() OVER (PARTITION BY customerID, extract_date ORDER BY loaded_at DESC, source_file DESC) = 1)
  WHERE Churn <> 'Yes' AND extract_date <= (SELECT last_day FROM days) - 7
), leavers AS (
  SELECT DISTINCT customerID, extract_date FROM customer_snapshots WHERE Churn = 'Yes'
), __MARGINS__, scored AS (
  SELECT {'name': name, 'version': version, 'day': extract_date} AS grp, margin AS score,
         CASE WHEN EXISTS (SELECT 1 FROM leavers l WHERE l.customerID = c.customerID
                           AND l.extract_date BETWEEN c.extract_date + 1 AND c.extract_date + 7) THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM margins JOIN customers c USING (rid)
), __AREAS__
SELECT m.name, m.version, d.extract_date, coalesce(n, 0) AS n, coalesce(n_pos, 0) AS n_pos, auc_roc
FROM (SELECT DISTINCT name, version FROM weighted) m
CROSS JOIN (SELECT DISTINCT extract_date FROM customer_snapshots WHERE extract_date <= (SELECT last_day FROM days) - 7) d
LEFT JOIN areas ON grp.name = m.name AND grp.version = m.version AND grp.day = d.extract_date
