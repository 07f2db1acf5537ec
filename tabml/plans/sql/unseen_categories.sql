WITH __KEPT__, long AS (
  SELECT extract_date, 'PaymentMethod' AS column_name, PaymentMethod AS value FROM kept_all
  UNION ALL SELECT extract_date, 'Contract', Contract FROM kept_all
  UNION ALL SELECT extract_date, 'InternetService', InternetService FROM kept_all
  UNION ALL SELECT extract_date, 'gender', gender FROM kept_all
  UNION ALL SELECT extract_date, 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR) FROM kept_all
  UNION ALL SELECT extract_date, 'Partner', Partner FROM kept_all
  UNION ALL SELECT extract_date, 'Dependents', Dependents FROM kept_all
  UNION ALL SELECT extract_date, 'PhoneService', PhoneService FROM kept_all
  UNION ALL SELECT extract_date, 'MultipleLines', MultipleLines FROM kept_all
  UNION ALL SELECT extract_date, 'OnlineSecurity', OnlineSecurity FROM kept_all
  UNION ALL SELECT extract_date, 'OnlineBackup', OnlineBackup FROM kept_all
  UNION ALL SELECT extract_date, 'DeviceProtection', DeviceProtection FROM kept_all
  UNION ALL SELECT extract_date, 'TechSupport', TechSupport FROM kept_all
  UNION ALL SELECT extract_date, 'StreamingTV', StreamingTV FROM kept_all
  UNION ALL SELECT extract_date, 'StreamingMovies', StreamingMovies FROM kept_all
  UNION ALL SELECT extract_date, 'PaperlessBilling', PaperlessBilling FROM kept_all
), base AS (
  SELECT DISTINCT column_name, value FROM long
  WHERE extract_date = (SELECT first_day FROM days) AND value IS NOT NULL
)
SELECT extract_date, column_name, value, count(*) AS n
FROM long
WHERE extract_date > (SELECT first_day FROM days) AND value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM base b WHERE b.column_name = long.column_name AND b.value = long.value)
GROUP BY extract_date, column_name, value
