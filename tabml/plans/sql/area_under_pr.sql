WITH __KEPT__, scored AS (
  SELECT 0 AS grp, MonthlyCharges AS score, CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM kept WHERE MonthlyCharges IS NOT NULL
), __AREAS__
SELECT n, n_pos, auc_pr FROM areas
