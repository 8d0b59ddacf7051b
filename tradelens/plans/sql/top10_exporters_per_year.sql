WITH ev AS (
  SELECT country, year, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS export_usd
  FROM trade_records WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL' AND year IS NOT NULL
  GROUP BY country, year)
SELECT year, rank, country, export_usd FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY export_usd DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
         country, export_usd FROM ev)
WHERE rank <= 10
