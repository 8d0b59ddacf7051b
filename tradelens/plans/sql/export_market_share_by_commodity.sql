WITH x AS (
  SELECT comm_code, year, country, sum(trade_usd) AS export_usd
  FROM trade_records
  WHERE flow = 'Export' AND comm_code IS NOT NULL AND comm_code <> 'TOTAL' AND year IS NOT NULL
    AND trade_usd > 0 AND NOT isnan(trade_usd)
  GROUP BY comm_code, year, country)
SELECT comm_code, year, country, export_usd,
       export_usd / sum(export_usd) OVER (PARTITION BY comm_code, year) AS share,
       CAST(row_number() OVER (PARTITION BY comm_code, year ORDER BY export_usd DESC, country ASC NULLS LAST) AS INTEGER) AS rank
FROM x
