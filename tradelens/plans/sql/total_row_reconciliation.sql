WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1)
SELECT country, year, flow,
       sum(CASE WHEN comm_code = 'TOTAL' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END) AS total_usd,
       coalesce(sum(CASE WHEN comm_code IS DISTINCT FROM 'TOTAL' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS detail_usd,
       sum(CASE WHEN comm_code = 'TOTAL' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END)
         - coalesce(sum(CASE WHEN comm_code IS DISTINCT FROM 'TOTAL' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS diff_usd,
       count(CASE WHEN comm_code IS DISTINCT FROM 'TOTAL' THEN 1 END) AS n_detail
FROM recs GROUP BY country, year, flow
HAVING count(CASE WHEN comm_code = 'TOTAL' THEN 1 END) > 0
