WITH __KEPT__, __NUMERIC_LONG__, cur AS (
  SELECT 0 AS grp, column_name, x FROM cur_all WHERE extract_date = (SELECT last_day FROM days)
), __BINS__
SELECT column_name, CAST(bin AS INTEGER) AS bin, lower, upper, CAST(ne AS BIGINT) AS n_baseline,
       CAST(na AS BIGINT) AS n_current, e AS share_baseline, a AS share_current,
       CAST(n_out_of_range AS BIGINT) AS n_out_of_range
FROM h
