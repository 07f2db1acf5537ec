WITH __KEPT__
SELECT 'tenure' AS column_name, count(tenure) AS n, avg(tenure) AS mean,
       CASE WHEN count(tenure) >= 2 THEN stddev_samp(tenure) END AS std FROM kept
UNION ALL
SELECT 'MonthlyCharges', count(MonthlyCharges), avg(MonthlyCharges),
       CASE WHEN count(MonthlyCharges) >= 2 THEN stddev_samp(MonthlyCharges) END FROM kept
UNION ALL
SELECT 'TotalCharges', count(total_charges), avg(total_charges),
       CASE WHEN count(total_charges) >= 2 THEN stddev_samp(total_charges) END FROM kept
