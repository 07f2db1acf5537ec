-- ROC and PR areas of `scored(score, label)` per group `grp`, ties as one point.
g AS (
  SELECT grp, score, sum(label) AS p, count(*) - sum(label) AS n FROM scored GROUP BY grp, score
), c AS (
  SELECT grp, score, p, n, sum(p) OVER (PARTITION BY grp ORDER BY score DESC) AS tp,
         sum(n) OVER (PARTITION BY grp ORDER BY score DESC) AS fp
  FROM g
), k AS (
  SELECT *, tp / (tp + fp) AS prec,
         lag(tp / (tp + fp)) OVER (PARTITION BY grp ORDER BY score DESC) AS prev
  FROM c
), areas AS (
  SELECT grp, CAST(sum(p) + sum(n) AS BIGINT) AS n, CAST(sum(p) AS BIGINT) AS n_pos,
         CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (tp - p / 2)) / (sum(p) * sum(n)) END AS auc_roc,
         CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (prec + coalesce(prev, prec)) / 2) / sum(p) END AS auc_pr
  FROM k GROUP BY grp
)
