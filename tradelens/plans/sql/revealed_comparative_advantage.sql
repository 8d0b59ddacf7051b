WITH base AS (
  SELECT country, category, year, sum(trade_usd) AS export_usd
  FROM trade_records
  WHERE flow = 'Export' AND comm_code IS DISTINCT FROM 'TOTAL' AND year IS NOT NULL AND category IS NOT NULL
    AND trade_usd > 0 AND NOT isnan(trade_usd)
  GROUP BY country, category, year)
SELECT country, category, year, export_usd,
       (export_usd / sum(export_usd) OVER (PARTITION BY country, year))
       / (sum(export_usd) OVER (PARTITION BY category, year) / sum(export_usd) OVER (PARTITION BY year)) AS rca
FROM base
