WITH __KEPT__, customers AS (
  SELECT *, row_number() OVER () AS rid FROM coerced WHERE extract_date = (SELECT last_day FROM days)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY loaded_at DESC, source_file DESC) = 1
), __MARGINS__, __MODELS__, own AS (
  SELECT e.rid, e.column_name, e.position, sum(e.effect) AS effect
  FROM effects e JOIN models m USING (name, version) JOIN margins USING (rid, name, version)
  WHERE name = 'churn_log_reg' GROUP BY e.rid, e.column_name, e.position
), centred AS (
  SELECT *, effect - avg(effect) OVER (PARTITION BY column_name) AS above FROM own
), shown AS (
  SELECT rid, column_name, v FROM texts
  UNION ALL SELECT rid, 'tenure', CAST(tenure AS VARCHAR) FROM customers
  UNION ALL SELECT rid, 'MonthlyCharges', CAST(MonthlyCharges AS VARCHAR) FROM customers
  UNION ALL SELECT rid, 'TotalCharges', CAST(total_charges AS VARCHAR) FROM customers
)
SELECT customerID, CAST(row_number() OVER (PARTITION BY rid ORDER BY above DESC, position) AS INTEGER) AS rank,
       column_name, v AS value, above AS effect
FROM centred JOIN shown USING (rid, column_name) JOIN customers USING (rid)
WHERE above > 1e-9
QUALIFY rank <= 3
