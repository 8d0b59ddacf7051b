WITH RECURSIVE vintages AS (SELECT 2002 AS vintage UNION ALL SELECT vintage + 1 FROM vintages WHERE vintage < 2023),
recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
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
latest AS (
  SELECT * FROM (SELECT vintage, record_id, trade_usd, lower(trim(action)) AS act,
                        row_number() OVER (PARTITION BY vintage, record_id ORDER BY revised_at DESC, revision_id DESC) AS k
                 FROM trade_revisions JOIN vintages ON revised_at <= make_timestamp(vintage, 1, 1, 0, 0, 0)
                 WHERE lower(trim(action)) IN ('update', 'delete')) WHERE k = 1),
states AS (
  SELECT t.vintage, r.year, n.canonical AS country, f.flow, v.act, CASE WHEN v.act = 'update' THEN v.trade_usd ELSE r.trade_usd END AS usd
  FROM recs r JOIN vintages t ON r.loaded_at <= make_timestamp(t.vintage, 1, 1, 0, 0, 0)
  JOIN names n ON r.country = n.name JOIN flows f ON lower(trim(r.flow)) = f.k
  LEFT JOIN latest v ON v.record_id = r.record_id AND v.vintage = t.vintage
  WHERE r.comm_code IS DISTINCT FROM 'TOTAL' AND r.year IS NOT NULL AND v.act IS DISTINCT FROM 'delete')
SELECT vintage, year, country, flow, count(*) AS n_records, count(act) AS n_corrected,
       coalesce(sum(usd) FILTER (WHERE NOT isnan(usd)), 0) AS trade_usd
FROM states GROUP BY ALL
