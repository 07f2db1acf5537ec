WITH __KEPT__
SELECT customerID, [CAST(tenure AS DOUBLE), MonthlyCharges, total_charges] AS numeric FROM kept
