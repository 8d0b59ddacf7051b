WITH stripped AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM trade_lines),
kept AS (SELECT *, string_split(t, ';') AS f FROM stripped WHERE split_part(t, ';', 1) <> 'country_or_area')
SELECT file_name, line_no, line FROM kept
