WITH __KEPT__, copies AS (
  SELECT *, count(*) AS c FROM customer_snapshots GROUP BY ALL
), rep AS (
  SELECT extract_date, sum(c - 1) AS n_repeated FROM copies GROUP BY extract_date
), k AS (
  SELECT extract_date, count(*) AS n_kept FROM kept_all GROUP BY extract_date
)
SELECT s.extract_date, count(*) AS n_rows, count(DISTINCT customerID) AS n_customers,
       CAST(any_value(rep.n_repeated) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE Churn = 'Yes') AS n_churn,
       CAST(coalesce(any_value(k.n_kept), 0) AS BIGINT) AS n_kept,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT source_file) AS n_files
FROM customer_snapshots s JOIN rep USING (extract_date) LEFT JOIN k USING (extract_date)
GROUP BY s.extract_date
