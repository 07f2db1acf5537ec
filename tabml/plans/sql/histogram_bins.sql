-- Baseline range and the ten bins of each feature; `cur` holds (grp, column_name, x).
r AS (
  SELECT column_name,
         min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
         max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
  FROM base GROUP BY column_name
), edges AS (
  SELECT column_name, bin, lo, hi, lo + bin * ((hi - lo) / 10) AS l,
         CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 10) END AS u
  FROM r CROSS JOIN range(10) t(bin)
), grps AS (
  SELECT DISTINCT grp, column_name FROM cur
), nb AS (
  SELECT e.column_name, e.bin, count(b.x) AS ne
  FROM edges e LEFT JOIN base b
    ON b.column_name = e.column_name AND b.x >= e.l AND (b.x < e.u OR (e.bin = 9 AND b.x = e.u))
  GROUP BY e.column_name, e.bin
), na AS (
  SELECT g.grp, e.column_name, e.bin, count(c.x) AS na
  FROM grps g JOIN edges e USING (column_name)
  LEFT JOIN cur c ON c.grp = g.grp AND c.column_name = e.column_name AND c.x >= e.l
                 AND (c.x < e.u OR (e.bin = 9 AND c.x = e.u))
  GROUP BY g.grp, e.column_name, e.bin
), oor AS (
  SELECT c.grp, c.column_name, count(*) FILTER (WHERE c.x < r.lo OR c.x > r.hi) AS n_out_of_range
  FROM cur c JOIN r USING (column_name) GROUP BY c.grp, c.column_name
), h AS (
  SELECT na.grp, na.column_name, na.bin, e.l AS lower, e.u AS upper, nb.ne, na.na, oor.n_out_of_range,
         nb.ne / sum(nb.ne) OVER (PARTITION BY na.grp, na.column_name) AS e,
         na.na / sum(na.na) OVER (PARTITION BY na.grp, na.column_name) AS a
  FROM na JOIN nb USING (column_name, bin) JOIN edges e USING (column_name, bin)
  JOIN oor USING (grp, column_name)
), psi_smoothed AS (
  SELECT grp, column_name,
         CASE WHEN sum(ne) > 0 AND sum(na) > 0 THEN
           sum((greatest(e, 1e-6) - greatest(a, 1e-6)) * ln(greatest(e, 1e-6) / greatest(a, 1e-6))) END AS psi
  FROM h GROUP BY grp, column_name
), psi_raw AS (
  SELECT grp, column_name,
         CASE WHEN sum(ne) > 0 AND sum(na) > 0 THEN
           sum(CASE WHEN e = 0 AND a = 0 THEN CAST('NaN' AS DOUBLE)
                    WHEN e = 0 OR a = 0 THEN CAST('Infinity' AS DOUBLE)
                    ELSE (e - a) * ln(e / a) END) END AS psi
  FROM h GROUP BY grp, column_name
)
