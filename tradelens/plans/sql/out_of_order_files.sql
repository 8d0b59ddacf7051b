WITH files AS (SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n_lines FROM trade_lines GROUP BY file_name),
later AS (
  SELECT *, min(arrived_at) OVER (ORDER BY file_name ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest_later_arrival
  FROM files)
SELECT file_name, arrived_at, earliest_later_arrival,
       (epoch_us(arrived_at) - epoch_us(earliest_later_arrival)) / 3600000000.0 AS hours_late, n_lines
FROM later WHERE arrived_at > earliest_later_arrival
