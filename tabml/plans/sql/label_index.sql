WITH __KEPT__
SELECT Churn, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Churn) - 1 AS DOUBLE) AS label
FROM kept WHERE Churn IS NOT NULL GROUP BY Churn
