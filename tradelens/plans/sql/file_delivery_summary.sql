WITH stripped AS (
  SELECT file_name, line_no, line, arrived_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM trade_lines),
all_lines AS (SELECT *, string_split(t, ';') AS f, split_part(t, ';', 1) = 'country_or_area' AS header FROM stripped),
kept AS (SELECT * FROM all_lines WHERE NOT header),
judged AS (
  SELECT file_name, line_no, CASE WHEN trim(t) = '' THEN 'blank'
         WHEN len(f) < 10 THEN 'short'
         WHEN (f[2] <> '' AND CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END IS NULL) OR (f[6] <> '' AND CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END IS NULL)
          OR (f[7] <> '' AND CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END IS NULL) OR (f[9] <> '' AND CASE WHEN regexp_full_match(trim(f[9]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[9]) AS DOUBLE)) THEN TRY_CAST(trim(f[9]) AS DOUBLE) END IS NULL) THEN 'bad_number' END AS reason
  FROM kept)
SELECT a.file_name, min(a.arrived_at) AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE a.header) AS n_headers,
       count(*) FILTER (WHERE NOT a.header AND j.reason IS NULL) AS n_good,
       count(*) FILTER (WHERE j.reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE j.reason = 'short') AS n_short,
       count(*) FILTER (WHERE j.reason = 'bad_number') AS n_bad_number,
       count(DISTINCT CASE WHEN NOT a.header THEN a.f[1] END) AS n_countries
FROM all_lines a LEFT JOIN judged j ON a.file_name = j.file_name AND a.line_no = j.line_no
GROUP BY a.file_name
