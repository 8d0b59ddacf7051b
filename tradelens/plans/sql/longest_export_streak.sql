WITH y AS (
  SELECT DISTINCT country, comm_code, year FROM trade_records
  WHERE flow = 'Export' AND year IS NOT NULL AND comm_code IS NOT NULL AND comm_code <> 'TOTAL'),
r AS (
  SELECT country, comm_code, year - row_number() OVER (PARTITION BY country, comm_code ORDER BY year) AS run, year FROM y),
runs AS (SELECT country, comm_code, run, min(year) AS start, count(*) AS length FROM r GROUP BY country, comm_code, run)
SELECT country, comm_code, CAST(arg_min(start, [-length, start]) AS INTEGER) AS streak_start,
       CAST(max(length) AS INTEGER) AS streak_years, CAST(count(*) AS INTEGER) AS n_runs
FROM runs GROUP BY country, comm_code
