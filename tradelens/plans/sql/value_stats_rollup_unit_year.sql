SELECT CASE grouping(unit, year) WHEN 0 THEN 'unit_year' WHEN 1 THEN 'unit' ELSE 'all' END AS level,
       unit, year, count(*) AS n_rows, count(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS n_values, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS sum_usd
FROM trade_records GROUP BY ROLLUP (unit, year)
