WITH __SERVED__, base AS (
  SELECT 'pooled' AS column_name, x FROM slots WHERE week = 'baseline'
), cur AS (
  SELECT 0 AS grp, 'pooled' AS column_name, x FROM slots WHERE week = 'current'
), __BINS__
SELECT CAST(sum(ne) AS BIGINT) AS n_baseline, CAST(sum(na) AS BIGINT) AS n_current, any_value(p.psi) AS psi
FROM h JOIN psi_smoothed p USING (grp, column_name)
