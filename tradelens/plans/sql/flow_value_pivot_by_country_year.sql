SELECT country, year,
       coalesce(sum(CASE WHEN flow = 'Export' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS export_usd,
       coalesce(sum(CASE WHEN flow = 'Import' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS import_usd,
       coalesce(sum(CASE WHEN flow = 'Re-Export' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS reexport_usd,
       coalesce(sum(CASE WHEN flow = 'Re-Import' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS reimport_usd,
       coalesce(sum(CASE WHEN flow = 'Export' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0)
         - coalesce(sum(CASE WHEN flow = 'Import' THEN CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END END), 0) AS balance_usd
FROM trade_records
WHERE comm_code IS DISTINCT FROM 'TOTAL' AND flow IN ('Export', 'Import', 'Re-Export', 'Re-Import')
GROUP BY country, year
