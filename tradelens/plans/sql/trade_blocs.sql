WITH RECURSIVE raw_names AS (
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
  WHERE year IS NOT NULL AND comm_code IS NOT NULL AND trade_usd IS NOT NULL AND NOT isnan(trade_usd)),
compared AS (
  SELECT exporter, importer, comm_code, year, sum(exported) AS export_usd, sum(imported) AS import_usd
  FROM sides WHERE exporter <> importer GROUP BY ALL),
positive AS (
  SELECT exporter, importer, comm_code, year, CASE WHEN export_usd > 0 AND isfinite(export_usd) THEN export_usd END AS e,
         CASE WHEN import_usd > 0 AND isfinite(import_usd) THEN import_usd END AS m
  FROM compared),
level AS (
  SELECT * REPLACE (m / coalesce((SELECT median(m / e) FROM positive), 1) AS m)
  FROM positive WHERE e IS NOT NULL OR m IS NOT NULL),
errors AS (
  SELECT country, avg(abs(ln(m / e))) AS error
  FROM (SELECT unnest([exporter, importer]) AS country, e, m FROM level WHERE e IS NOT NULL AND m IS NOT NULL)
  GROUP BY country),
agreed AS (
  SELECT exporter, importer, comm_code, year,
         CASE WHEN m IS NULL THEN 'export' WHEN e IS NULL THEN 'import' ELSE 'both' END AS sides,
         CASE WHEN m IS NULL THEN e WHEN e IS NULL THEN m WHEN a.error + b.error = 0 THEN (e + m) / 2
              ELSE (b.error * e + a.error * m) / (a.error + b.error) END AS value_usd
  FROM level LEFT JOIN errors a ON a.country = exporter LEFT JOIN errors b ON b.country = importer),
imports AS (SELECT year, importer AS country, sum(value_usd) AS total FROM agreed GROUP BY ALL),
mains AS (
  SELECT year, exporter AS country, importer AS main_partner
  FROM (SELECT year, exporter, importer, sum(value_usd) AS usd FROM agreed GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY year, exporter ORDER BY usd DESC, importer) = 1),
countries AS (
  SELECT year, country, main_partner, coalesce(theirs.total, 0) > coalesce(own.total, 0) AS depends
  FROM mains FULL JOIN imports own USING (year, country) LEFT JOIN imports theirs ON theirs.year = coalesce(mains.year, own.year) AND theirs.country = main_partner),
chains AS (
  SELECT year, country, main_partner, country AS hub, 0 AS n_steps FROM countries
  UNION ALL
  SELECT c.year, c.country, c.main_partner, next.main_partner, n_steps + 1
  FROM chains c JOIN countries next ON next.year = c.year AND next.country = c.hub WHERE next.depends)
SELECT year, country, main_partner, hub, n_steps FROM chains
QUALIFY row_number() OVER (PARTITION BY year, country ORDER BY n_steps DESC) = 1
