WITH __KEPT__, __NUMERIC_LONG__, cur AS (
  SELECT 0 AS grp, column_name, x FROM cur_all WHERE extract_date = (SELECT last_day FROM days)
), __BINS__
SELECT column_name, psi FROM psi_smoothed
