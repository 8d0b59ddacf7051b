SELECT flow, unit, commodity, total_quantity FROM (
  SELECT flow, unit, commodity, sum(quantity) AS total_quantity,
         row_number() OVER (PARTITION BY flow, unit ORDER BY sum(quantity) DESC, commodity ASC NULLS LAST) AS rn
  FROM trade_records WHERE year = 2016 AND quantity IS NOT NULL AND NOT isnan(quantity)
  GROUP BY flow, unit, commodity)
WHERE rn = 1
