WITH __KEPT__
SELECT Contract || CASE WHEN tenure < 10 THEN '_new' ELSE '_old' END AS cell, count(*) AS n,
       CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS n_churn,
       avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS probability
FROM kept GROUP BY 1
