SELECT unit, year, category, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) / count(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS avg_usd
FROM trade_records WHERE country = 'Brazil' AND flow = 'Export'
GROUP BY unit, year, category
