SELECT flow, commodity, n_transactions FROM (
  SELECT flow, commodity, count(*) AS n_transactions,
         row_number() OVER (PARTITION BY flow ORDER BY count(*) DESC, commodity ASC NULLS LAST) AS rn
  FROM trade_records WHERE year = 2016 GROUP BY flow, commodity)
WHERE rn = 1
