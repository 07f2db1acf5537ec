-- Valid request rows of the first and the last week, as (week, slot, x).
served AS (
  SELECT CASE WHEN CAST(timezone('UTC', received_at) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
                THEN 'baseline'
              WHEN CAST(timezone('UTC', received_at) AS DATE) BETWEEN DATE '2026-03-22' AND DATE '2026-03-28'
                THEN 'current' END AS week,
         unnest(features) AS row
  FROM score_requests
), good AS (
  SELECT week, row FROM served
  WHERE week IS NOT NULL AND row IS NOT NULL AND len(row) = 23
    AND NOT list_bool_or(list_transform(row, lambda v: v IS NULL OR NOT isfinite(v)))
), slots AS (
  SELECT week, generate_subscripts(row, 1) - 1 AS slot, unnest(row) AS x FROM good
)
