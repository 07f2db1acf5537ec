SELECT request_id, received_at, CAST(row_pos AS INTEGER) AS row_pos,
       CAST(len("values") AS INTEGER) AS width, "values"
FROM (SELECT request_id, received_at, unnest(features) AS "values",
             generate_subscripts(features, 1) - 1 AS row_pos
      FROM score_requests WHERE features IS NOT NULL AND len(features) > 0)
