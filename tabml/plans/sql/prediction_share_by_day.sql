WITH __MODELS__
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, model_name, model_version,
       count(*) AS n_rows, count(*) FILTER (WHERE prediction = 1.0) AS n_churn,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS share
FROM scored GROUP BY ALL
