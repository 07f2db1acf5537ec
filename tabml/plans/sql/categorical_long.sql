-- Kept rows of the latest extract as (column_name, value) text pairs, categorical columns only.
cat_long AS (
  SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value FROM kept
  UNION ALL SELECT 'Contract', Contract FROM kept
  UNION ALL SELECT 'InternetService', InternetService FROM kept
  UNION ALL SELECT 'gender', gender FROM kept
  UNION ALL SELECT 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR) FROM kept
  UNION ALL SELECT 'Partner', Partner FROM kept
  UNION ALL SELECT 'Dependents', Dependents FROM kept
  UNION ALL SELECT 'PhoneService', PhoneService FROM kept
  UNION ALL SELECT 'MultipleLines', MultipleLines FROM kept
  UNION ALL SELECT 'OnlineSecurity', OnlineSecurity FROM kept
  UNION ALL SELECT 'OnlineBackup', OnlineBackup FROM kept
  UNION ALL SELECT 'DeviceProtection', DeviceProtection FROM kept
  UNION ALL SELECT 'TechSupport', TechSupport FROM kept
  UNION ALL SELECT 'StreamingTV', StreamingTV FROM kept
  UNION ALL SELECT 'StreamingMovies', StreamingMovies FROM kept
  UNION ALL SELECT 'PaperlessBilling', PaperlessBilling FROM kept
), cat_index AS (
  SELECT column_name, value, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS idx
  FROM cat_long WHERE value IS NOT NULL GROUP BY column_name, value
)
