WITH ev AS (
  SELECT country, year, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS export_usd
  FROM trade_records WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL' AND year IS NOT NULL
  GROUP BY country, year)
SELECT a.country, a.year, a.export_usd, b.export_usd AS prev_usd,
       CASE WHEN b.export_usd <> 0 THEN (a.export_usd - b.export_usd) / b.export_usd END AS growth
FROM ev a LEFT JOIN ev b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
