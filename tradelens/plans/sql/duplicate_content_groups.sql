SELECT country, year, comm_code, commodity, flow, trade_usd, weight_kg, unit, quantity, category,
       count(DISTINCT record_id) AS n_records, count(*) AS n_rows
FROM trade_records
GROUP BY country, year, comm_code, commodity, flow, trade_usd, weight_kg, unit, quantity, category
HAVING count(DISTINCT record_id) >= 2
