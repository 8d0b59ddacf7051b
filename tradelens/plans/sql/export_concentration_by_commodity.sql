SELECT comm_code, year, count(*) AS n_countries, sum(x) AS total_usd, sum(x * x) / (sum(x) * sum(x)) AS hhi
FROM (SELECT comm_code, year, country, sum(trade_usd) AS x
      FROM trade_records
      WHERE flow = 'Export' AND comm_code IS NOT NULL AND comm_code <> 'TOTAL' AND year IS NOT NULL
        AND trade_usd > 0 AND NOT isnan(trade_usd)
      GROUP BY comm_code, year, country)
GROUP BY comm_code, year
