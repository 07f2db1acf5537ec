WITH __KEPT__, __NUMERIC_LONG__, cur AS (
  SELECT extract_date AS grp, column_name, x FROM cur_all
), __BINS__
SELECT grp AS extract_date, column_name, psi,
       coalesce(NOT isnan(psi) AND psi > 0.2, false) AS retrain
FROM psi_smoothed
