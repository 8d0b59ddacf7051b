SELECT comm_code, count(DISTINCT commodity) AS n_names, count(*) AS n_rows
FROM trade_records WHERE comm_code IS NOT NULL AND commodity IS NOT NULL
GROUP BY comm_code HAVING count(DISTINCT commodity) >= 2
