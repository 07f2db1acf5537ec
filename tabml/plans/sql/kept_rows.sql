-- Rows of customer_snapshots kept by the daily feature job, with coerced charges.
coerced AS (
  SELECT * EXCLUDE (_t),
         CASE WHEN regexp_matches(_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(_t AS DOUBLE)
              WHEN lower(_t) = 'nan' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_matches(lower(_t), '^\+?inf(inity)?$') THEN CAST('Infinity' AS DOUBLE)
              WHEN regexp_matches(lower(_t), '^-inf(inity)?$') THEN CAST('-Infinity' AS DOUBLE)
         END AS total_charges
  FROM (SELECT *, regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS _t FROM customer_snapshots)
), kept_all AS (
  SELECT * FROM coerced
  WHERE total_charges IS NOT NULL AND NOT isnan(total_charges)
    AND gender IS NOT NULL AND SeniorCitizen IS NOT NULL AND Partner IS NOT NULL
    AND Dependents IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL
    AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL AND OnlineSecurity IS NOT NULL
    AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL AND TechSupport IS NOT NULL
    AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL AND Contract IS NOT NULL
    AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL AND MonthlyCharges IS NOT NULL
), days AS (
  SELECT min(extract_date) AS first_day, max(extract_date) AS last_day FROM customer_snapshots
), kept AS (
  SELECT * FROM kept_all WHERE extract_date = (SELECT last_day FROM days)
), kept_first AS (
  SELECT * FROM kept_all WHERE extract_date = (SELECT first_day FROM days)
)
