SELECT 'record_id' AS column_name, count(*) AS n_rows, count(*) - count(record_id) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT record_id) AS n_distinct FROM trade_records
UNION ALL
SELECT 'country' AS column_name, count(*) AS n_rows, count(*) - count(country) AS n_null, CAST(count(CASE WHEN country = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT country) AS n_distinct FROM trade_records
UNION ALL
SELECT 'year' AS column_name, count(*) AS n_rows, count(*) - count(year) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT year) AS n_distinct FROM trade_records
UNION ALL
SELECT 'comm_code' AS column_name, count(*) AS n_rows, count(*) - count(comm_code) AS n_null, CAST(count(CASE WHEN comm_code = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT comm_code) AS n_distinct FROM trade_records
UNION ALL
SELECT 'commodity' AS column_name, count(*) AS n_rows, count(*) - count(commodity) AS n_null, CAST(count(CASE WHEN commodity = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT commodity) AS n_distinct FROM trade_records
UNION ALL
SELECT 'flow' AS column_name, count(*) AS n_rows, count(*) - count(flow) AS n_null, CAST(count(CASE WHEN flow = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT flow) AS n_distinct FROM trade_records
UNION ALL
SELECT 'trade_usd' AS column_name, count(*) AS n_rows, count(*) - count(trade_usd) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(count(CASE WHEN isnan(trade_usd) THEN 1 END) AS BIGINT) AS n_nan, count(DISTINCT trade_usd) AS n_distinct FROM trade_records
UNION ALL
SELECT 'weight_kg' AS column_name, count(*) AS n_rows, count(*) - count(weight_kg) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(count(CASE WHEN isnan(weight_kg) THEN 1 END) AS BIGINT) AS n_nan, count(DISTINCT weight_kg) AS n_distinct FROM trade_records
UNION ALL
SELECT 'unit' AS column_name, count(*) AS n_rows, count(*) - count(unit) AS n_null, CAST(count(CASE WHEN unit = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT unit) AS n_distinct FROM trade_records
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS n_rows, count(*) - count(quantity) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(count(CASE WHEN isnan(quantity) THEN 1 END) AS BIGINT) AS n_nan, count(DISTINCT quantity) AS n_distinct FROM trade_records
UNION ALL
SELECT 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_null, CAST(count(CASE WHEN category = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT category) AS n_distinct FROM trade_records
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS n_rows, count(*) - count(source_file) AS n_null, CAST(count(CASE WHEN source_file = '' THEN 1 END) AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT source_file) AS n_distinct FROM trade_records
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS n_rows, count(*) - count(loaded_at) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_nan, count(DISTINCT loaded_at) AS n_distinct FROM trade_records
