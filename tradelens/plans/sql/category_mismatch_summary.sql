SELECT t.comm_code, c.category AS expected_category, t.category, count(*) AS n_rows
FROM trade_records t JOIN commodity_codes c ON t.comm_code = c.comm_code
WHERE t.category IS DISTINCT FROM c.category
GROUP BY t.comm_code, c.category, t.category
