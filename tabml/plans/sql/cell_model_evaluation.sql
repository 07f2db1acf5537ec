WITH __KEPT__, rates AS (
  SELECT Contract || CASE WHEN tenure < 10 THEN '_new' ELSE '_old' END AS cell,
         avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
  FROM kept_first GROUP BY 1
), scored AS (
  SELECT 0 AS grp, r.rate AS score, CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM kept k JOIN rates r ON r.cell = k.Contract || CASE WHEN k.tenure < 10 THEN '_new' ELSE '_old' END
), __AREAS__
SELECT n AS n_scored, n_pos, auc_roc, auc_pr FROM areas
