SELECT year, count(*) AS n_rows,
       count(CASE WHEN loaded_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0) THEN 1 END) AS n_late,
       count(CASE WHEN loaded_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0) THEN 1 END) / count(*) AS late_share,
       max(loaded_at) AS last_loaded_at
FROM trade_records WHERE year IS NOT NULL GROUP BY year
