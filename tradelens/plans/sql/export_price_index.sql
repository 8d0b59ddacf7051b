WITH goods AS (
  SELECT country, comm_code, unit, year, sum(quantity) AS q, sum(trade_usd) / sum(quantity) AS p
  FROM trade_records
  WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND year IS NOT NULL
    AND trade_usd > 0 AND isfinite(trade_usd) AND quantity > 0 AND isfinite(quantity)
  GROUP BY ALL),
sums AS (
  SELECT b.country, b.year, count(*) AS n_goods,
         sum(b.p * a.q) / sum(a.p * a.q) AS laspeyres, sum(b.p * b.q) / sum(a.p * b.q) AS paasche
  FROM goods b JOIN goods a ON a.country IS NOT DISTINCT FROM b.country AND a.comm_code = b.comm_code
    AND a.unit IS NOT DISTINCT FROM b.unit AND a.year = b.year - 1
  GROUP BY b.country, b.year)
SELECT *, sqrt(laspeyres * paasche) AS fisher FROM sums
