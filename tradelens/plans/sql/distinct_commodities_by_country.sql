SELECT country, flow, count(DISTINCT comm_code) AS n_codes
FROM trade_records WHERE comm_code IS NOT NULL AND comm_code <> 'TOTAL'
GROUP BY country, flow
