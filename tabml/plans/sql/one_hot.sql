WITH __KEPT__, __CATEGORICAL__, k AS (
  SELECT column_name, count(*) AS k FROM cat_index GROUP BY column_name
)
SELECT c.column_name, c.value, c.idx,
       list_transform(range(k.k - 1), lambda i: CASE WHEN CAST(i AS DOUBLE) = c.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS slots
FROM cat_index c JOIN k USING (column_name)
WHERE c.column_name IN ('PaymentMethod', 'Contract', 'InternetService')
