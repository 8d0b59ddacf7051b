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
exported AS (
  SELECT n.canonical AS country, p.repaired_code AS comm_code, sum(r.trade_usd) AS x
  FROM recs r JOIN names n ON r.country = n.name JOIN repaired p USING (record_id)
  WHERE lower(trim(r.flow)) = 'export' AND r.comm_code IS DISTINCT FROM 'TOTAL' AND r.trade_usd > 0 AND isfinite(r.trade_usd)
    AND p.repaired_code IS NOT NULL
  GROUP BY ALL),
links AS (
  SELECT country, comm_code
  FROM (SELECT *, sum(x) OVER () AS x_all, sum(x) OVER (PARTITION BY country) AS x_country, sum(x) OVER (PARTITION BY comm_code) AS x_code
        FROM exported)
  WHERE x / x_country >= x_code / x_all * (1 - 1e-12)),
common AS (SELECT comm_code, count(*) AS n FROM links GROUP BY comm_code),
close AS (
  SELECT a.comm_code AS p, b.comm_code AS q, count(*) / greatest(any_value(np.n), any_value(nq.n)) AS closeness
  FROM links a JOIN links b ON a.country = b.country AND a.comm_code <> b.comm_code
  JOIN common np ON np.comm_code = a.comm_code JOIN common nq ON nq.comm_code = b.comm_code
  GROUP BY p, q),
own AS (SELECT l.country, p AS comm_code, sum(closeness) AS own FROM close JOIN links l ON l.comm_code = q GROUP BY ALL),
whole AS (SELECT p AS comm_code, sum(closeness) AS whole FROM close GROUP BY p)
SELECT o.country, o.comm_code, coalesce(x, 0) AS export_usd, own / whole AS density
FROM own o JOIN whole USING (comm_code) LEFT JOIN exported e ON e.country = o.country AND e.comm_code = o.comm_code
WHERE NOT EXISTS (FROM links l WHERE l.country = o.country AND l.comm_code = o.comm_code)
