SELECT country, year, category, category_usd,
       CASE WHEN sum(category_usd) OVER (PARTITION BY country, year) <> 0
            THEN category_usd / sum(category_usd) OVER (PARTITION BY country, year) END AS share
FROM (SELECT country, year, category, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS category_usd
      FROM trade_records WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL' GROUP BY country, year, category)
