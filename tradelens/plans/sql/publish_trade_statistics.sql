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
flows AS (SELECT * FROM (VALUES ('export', 'Export'), ('import', 'Import'), ('re-export', 'Re-Export'), ('re-import', 'Re-Import')) f(k, flow)),
described AS (
  SELECT lower(trim(description)) AS d, min(comm_code) AS code FROM commodity_codes
  WHERE level = 6 AND description IS NOT NULL GROUP BY d HAVING count(*) = 1),
repaired AS (
  SELECT r.record_id, r.comm_code, coalesce(l.comm_code, z.comm_code, d.code) AS repaired_code,
         CASE WHEN l.comm_code IS NOT NULL THEN 'listed' WHEN z.comm_code IS NOT NULL THEN 'zero'
              WHEN d.code IS NOT NULL THEN 'description' ELSE 'none' END AS method
  FROM recs r LEFT JOIN commodity_codes l ON l.comm_code = r.comm_code
  LEFT JOIN commodity_codes z ON length(r.comm_code) < 6 AND z.comm_code = lpad(r.comm_code, 6, '0')
  LEFT JOIN described d ON d.d = lower(trim(r.commodity))),
latest AS (
  SELECT * FROM (SELECT *, lower(trim(action)) AS act,
                        row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) AS k
                 FROM trade_revisions WHERE lower(trim(action)) IN ('update', 'delete')) WHERE k = 1),
corrected AS (
  SELECT r.record_id, r.year, n.canonical AS country, f.flow,
         CASE WHEN v.act = 'update' THEN v.trade_usd ELSE r.trade_usd END AS usd,
         CASE WHEN v.act = 'update' THEN v.weight_kg ELSE r.weight_kg END AS kg
  FROM recs r JOIN names n ON r.country = n.name JOIN flows f ON lower(trim(r.flow)) = f.k
  LEFT JOIN latest v ON v.record_id = r.record_id
  WHERE r.comm_code IS DISTINCT FROM 'TOTAL' AND r.year IS NOT NULL AND v.act IS DISTINCT FROM 'delete')
SELECT year, country, flow, c.category, count(*) AS n_records,
       coalesce(sum(usd) FILTER (WHERE NOT isnan(usd)), 0) AS trade_usd,
       coalesce(sum(kg) FILTER (WHERE NOT isnan(kg)), 0) AS weight_kg
FROM corrected JOIN repaired p USING (record_id) LEFT JOIN commodity_codes c ON c.comm_code = p.repaired_code
GROUP BY ALL
