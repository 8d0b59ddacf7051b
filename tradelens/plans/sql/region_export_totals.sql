SELECT a.region, t.year, count(*) AS n_rows, count(DISTINCT t.country) AS n_countries,
       coalesce(sum(CASE WHEN isnan(t.trade_usd) THEN NULL ELSE t.trade_usd END), 0) AS export_usd
FROM trade_records t JOIN country_areas a ON t.country = a.country
WHERE t.flow = 'Export' AND t.comm_code IS DISTINCT FROM 'TOTAL' AND NOT a.is_aggregate
GROUP BY a.region, t.year
