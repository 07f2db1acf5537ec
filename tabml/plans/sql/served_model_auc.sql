WITH __MODELS__, labels AS (
  SELECT customerID AS customer_id, max(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS label
  FROM customer_snapshots
  WHERE extract_date = (SELECT max(extract_date) FROM customer_snapshots) GROUP BY customerID
), scored2 AS (
  SELECT struct_pack(model_name := s.model_name, model_version := s.model_version) AS grp,
         s.probability AS score, l.label
  FROM scored s JOIN labels l USING (customer_id)
), __AREAS2__
SELECT grp.model_name AS model_name, grp.model_version AS model_version, n, n_pos, auc_roc FROM areas
