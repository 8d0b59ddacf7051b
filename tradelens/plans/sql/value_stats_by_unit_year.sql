SELECT unit, year, max(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS max_usd, min(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS min_usd, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) / count(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS avg_usd
FROM trade_records GROUP BY unit, year
