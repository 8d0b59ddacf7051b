WITH n AS (SELECT year, count(*) AS n FROM trade_records WHERE year IS NOT NULL GROUP BY year)
SELECT t.year, t.comm_code, count(*) AS n_rows_est
FROM trade_records t JOIN n ON t.year = n.year
WHERE t.comm_code IS NOT NULL
GROUP BY t.year, t.comm_code, n.n HAVING count(*) >= 0.01 * n.n
