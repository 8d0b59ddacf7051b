WITH raw_names AS (
  SELECT reporter AS name FROM partner_trades WHERE reporter IS NOT NULL
  UNION SELECT partner FROM partner_trades WHERE partner IS NOT NULL
  UNION SELECT country FROM country_areas),
trimmed AS (SELECT name, regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g') AS t FROM raw_names),
forms AS (
  SELECT name, lower(regexp_replace(CASE WHEN length(t) >= 2 AND t LIKE '"%"' THEN substr(t, 2, length(t) - 2) ELSE t END,
                                    '^\s+|\s+$', '', 'g')) AS form
  FROM trimmed),
listed AS (
  SELECT form, min(country) AS canonical, arg_min(is_aggregate, country) AS is_aggregate
  FROM country_areas JOIN forms ON name = country GROUP BY form),
names AS (SELECT name, canonical FROM forms JOIN listed USING (form) WHERE NOT is_aggregate),
sides AS (
  SELECT CASE WHEN sold THEN r.canonical ELSE p.canonical END AS exporter,
         CASE WHEN sold THEN p.canonical ELSE r.canonical END AS importer, comm_code, year,
         CASE WHEN sold THEN trade_usd END AS exported, CASE WHEN NOT sold THEN trade_usd END AS imported
  FROM (SELECT *, lower(trim(flow)) = 'export' AS sold FROM partner_trades WHERE lower(trim(flow)) IN ('export', 'import')) t
  JOIN names r ON r.name = t.reporter JOIN names p ON p.name = t.partner
  WHERE year IS NOT NULL AND comm_code IS NOT NULL AND trade_usd IS NOT NULL AND NOT isnan(trade_usd))
SELECT exporter, importer, comm_code, year, sum(exported) AS export_usd, sum(imported) AS import_usd,
       sum(imported) - sum(exported) AS gap_usd
FROM sides GROUP BY ALL
