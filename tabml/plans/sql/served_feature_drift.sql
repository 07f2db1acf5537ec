WITH __SERVED__, base AS (
  SELECT slot AS column_name, x FROM slots WHERE week = 'baseline'
), cur AS (
  SELECT 0 AS grp, slot AS column_name, x FROM slots WHERE week = 'current'
), __BINS__
SELECT CAST(h.column_name AS INTEGER) AS slot, CAST(sum(ne) AS BIGINT) AS n_baseline,
       CAST(sum(na) AS BIGINT) AS n_current, CAST(any_value(n_out_of_range) AS BIGINT) AS n_out_of_range,
       any_value(p.psi) AS psi
FROM h JOIN psi_smoothed p USING (grp, column_name) GROUP BY h.column_name
