SELECT flow, country, avg_usd FROM (
  SELECT flow, country, avg_usd,
         row_number() OVER (PARTITION BY flow ORDER BY avg_usd DESC, country ASC NULLS LAST) AS rn
  FROM (SELECT flow, country, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) / count(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS avg_usd
        FROM trade_records GROUP BY flow, country)
  WHERE avg_usd IS NOT NULL)
WHERE rn = 1
