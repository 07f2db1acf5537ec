WITH __KEPT__, st AS (
  SELECT avg(tenure) AS m1, stddev_samp(tenure) AS s1,
         avg(MonthlyCharges) AS m2, stddev_samp(MonthlyCharges) AS s2,
         avg(total_charges) AS m3, stddev_samp(total_charges) AS s3 FROM kept
)
SELECT customerID,
       [CASE WHEN s1 > 0 THEN (tenure - m1) / s1 ELSE 0.0 END,
        CASE WHEN s2 > 0 THEN (MonthlyCharges - m2) / s2 ELSE 0.0 END,
        CASE WHEN s3 > 0 THEN (total_charges - m3) / s3 ELSE 0.0 END] AS scaled
FROM kept, st
