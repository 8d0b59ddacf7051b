SELECT year, count(*) AS n_rows FROM trade_records GROUP BY year
