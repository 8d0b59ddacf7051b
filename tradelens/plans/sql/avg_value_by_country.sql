SELECT country, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) / count(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS avg_usd
FROM trade_records WHERE flow = 'Export' GROUP BY country
