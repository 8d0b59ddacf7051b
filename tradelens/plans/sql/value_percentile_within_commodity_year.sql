WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1)
SELECT record_id, comm_code, flow, year, trade_usd,
       count(*) OVER (PARTITION BY comm_code, flow, year) AS n_group,
       CASE WHEN count(*) OVER (PARTITION BY comm_code, flow, year) > 1
            THEN (rank() OVER (PARTITION BY comm_code, flow, year ORDER BY trade_usd) - 1)
                 / (count(*) OVER (PARTITION BY comm_code, flow, year) - 1)
            ELSE 0.0 END AS pct_rank
FROM recs WHERE trade_usd IS NOT NULL AND NOT isnan(trade_usd)
