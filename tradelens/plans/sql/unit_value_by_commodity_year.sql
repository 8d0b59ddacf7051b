SELECT comm_code, unit, year, flow, count(*) AS n_rows, sum(trade_usd) AS total_usd,
       sum(quantity) AS total_quantity, sum(trade_usd) / sum(quantity) AS unit_value
FROM trade_records
WHERE comm_code IS DISTINCT FROM 'TOTAL' AND trade_usd IS NOT NULL AND NOT isnan(trade_usd) AND quantity > 0 AND NOT isnan(quantity)
GROUP BY comm_code, unit, year, flow
