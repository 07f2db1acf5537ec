WITH __KEPT__
SELECT extract_date, count(*) AS n_rows,
       count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS n_missing,
       count(*) FILTER (WHERE total_charges IS NOT NULL AND NOT isnan(total_charges)) AS n_kept
FROM coerced GROUP BY extract_date
