SELECT t.comm_code, count(*) AS n_rows,
       max(CASE WHEN c.comm_code IS NOT NULL THEN c.comm_code END) AS candidate
FROM trade_records t
LEFT JOIN commodity_codes c ON c.comm_code = CASE WHEN length(t.comm_code) < 6 THEN lpad(t.comm_code, 6, '0') ELSE t.comm_code END
WHERE t.comm_code IS NOT NULL AND t.comm_code NOT IN (SELECT comm_code FROM commodity_codes)
GROUP BY t.comm_code
