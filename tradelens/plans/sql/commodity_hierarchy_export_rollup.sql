WITH RECURSIVE codes AS (SELECT comm_code, level, parent_code FROM commodity_codes WHERE level IN (2, 4, 6)),
anc(comm_code, ancestor) AS (
  SELECT comm_code, comm_code FROM codes
  UNION ALL
  SELECT a.comm_code, c.parent_code FROM anc a JOIN codes c ON c.comm_code = a.ancestor WHERE c.parent_code IS NOT NULL),
direct AS (
  SELECT comm_code, count(*) AS n_rows, coalesce(sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END), 0) AS export_usd
  FROM trade_records WHERE flow = 'Export' GROUP BY comm_code),
rolled AS (SELECT a.ancestor AS comm_code, sum(d.n_rows) AS n_rows, sum(d.export_usd) AS export_usd
           FROM anc a JOIN direct d ON d.comm_code = a.comm_code GROUP BY a.ancestor)
SELECT c.comm_code, c.level, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS n_rows, coalesce(r.export_usd, 0.0) AS export_usd
FROM codes c LEFT JOIN rolled r ON r.comm_code = c.comm_code
