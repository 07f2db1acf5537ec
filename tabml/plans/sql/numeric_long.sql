-- Kept rows of every day as (extract_date, column_name, x) for the three numeric columns.
num_long AS (
  SELECT extract_date, 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM kept_all
  UNION ALL SELECT extract_date, 'MonthlyCharges', MonthlyCharges FROM kept_all
  UNION ALL SELECT extract_date, 'total_charges', total_charges FROM kept_all
), base AS (
  SELECT column_name, x FROM num_long
  WHERE extract_date = (SELECT first_day FROM days) AND x IS NOT NULL AND isfinite(x)
), cur_all AS (
  SELECT extract_date, column_name, x FROM num_long WHERE x IS NOT NULL AND isfinite(x)
)
