WITH __KEPT__
SELECT TotalCharges, count(*) AS n, any_value(total_charges) AS total_charges
FROM coerced GROUP BY TotalCharges
