WITH stripped AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM trade_lines),
kept AS (SELECT *, string_split(t, ';') AS f FROM stripped WHERE split_part(t, ';', 1) <> 'country_or_area'),
judged AS (
  SELECT file_name, line_no, CASE WHEN trim(t) = '' THEN 'blank'
         WHEN len(f) < 10 THEN 'short'
         WHEN (f[2] <> '' AND CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END IS NULL) OR (f[6] <> '' AND CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END IS NULL)
          OR (f[7] <> '' AND CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END IS NULL) OR (f[9] <> '' AND CASE WHEN regexp_full_match(trim(f[9]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[9]) AS DOUBLE)) THEN TRY_CAST(trim(f[9]) AS DOUBLE) END IS NULL) THEN 'bad_number' END AS reason
  FROM kept)
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged WHERE reason IS NOT NULL GROUP BY file_name, reason
