SELECT country, comm_code, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, count(*) AS n_rows
FROM trade_records WHERE year IS NOT NULL AND comm_code IS NOT NULL
GROUP BY country, comm_code
