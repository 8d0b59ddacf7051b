SELECT country, rank, comm_code, export_usd FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY export_usd DESC, comm_code ASC) AS INTEGER) AS rank,
         comm_code, export_usd
  FROM (SELECT country, comm_code, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS export_usd
        FROM trade_records WHERE flow = 'Export' AND comm_code IS NOT NULL AND comm_code <> 'TOTAL'
        GROUP BY country, comm_code))
WHERE rank <= 5
