WITH __MODELS__, per AS (
  SELECT customer_id, max(probability) AS probability, count(*) AS n_rows
  FROM scored WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, customer_id) AS INTEGER) AS rank,
       customer_id, probability, n_rows
FROM per ORDER BY probability DESC, customer_id LIMIT 100
