WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
raw_names AS (SELECT country AS name FROM trade_records WHERE country IS NOT NULL UNION SELECT country FROM country_areas),
trimmed AS (SELECT name, regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g') AS t FROM raw_names),
forms AS (
  SELECT name, lower(regexp_replace(CASE WHEN length(t) >= 2 AND t LIKE '"%"' THEN substr(t, 2, length(t) - 2) ELSE t END,
                                    '^\s+|\s+$', '', 'g')) AS form
  FROM trimmed),
listed AS (
  SELECT form, min(country) AS canonical, arg_min(is_aggregate, country) AS is_aggregate
  FROM country_areas JOIN forms ON name = country GROUP BY form),
names AS (SELECT name, canonical FROM forms JOIN listed USING (form) WHERE NOT is_aggregate),
flows AS (SELECT * FROM (VALUES ('export', 'Export'), ('import', 'Import'), ('re-export', 'Re-Export'), ('re-import', 'Re-Import')) f(k, flow))
SELECT r.record_id, n.canonical AS country, r.year, r.comm_code, r.commodity, f.flow,
       CASE WHEN isnan(r.trade_usd) THEN NULL ELSE r.trade_usd END AS trade_usd,
       CASE WHEN isnan(r.weight_kg) THEN NULL ELSE r.weight_kg END AS weight_kg,
       r.unit,
       CASE WHEN isnan(r.quantity) THEN NULL ELSE r.quantity END AS quantity,
       r.category, r.source_file, r.loaded_at
FROM recs r JOIN names n ON r.country = n.name JOIN flows f ON lower(trim(r.flow)) = f.k
WHERE r.comm_code IS DISTINCT FROM 'TOTAL'
