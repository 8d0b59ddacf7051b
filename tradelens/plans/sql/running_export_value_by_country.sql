WITH ev AS (
  SELECT country, year, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS export_usd
  FROM trade_records WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL' AND year IS NOT NULL
  GROUP BY country, year)
SELECT country, year, export_usd,
       sum(export_usd) OVER (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_usd
FROM ev
