SELECT country, year, commodity, flow, CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END AS trade_usd, unit, category
FROM trade_records WHERE country = 'Brazil'
