WITH listed AS (SELECT country AS canonical, lower(regexp_replace((CASE WHEN length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) >= 2 AND regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') LIKE '"%"' THEN substr(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') END), '^\s+|\s+$', '', 'g')) AS form FROM country_areas),
forms AS (SELECT form, min(canonical) AS canonical FROM listed GROUP BY form HAVING count(*) = 1),
vals AS (SELECT country, count(*) AS n_rows FROM trade_records WHERE country IS NOT NULL
         AND country NOT IN (SELECT country FROM country_areas) GROUP BY country)
SELECT v.country, f.canonical, v.n_rows FROM vals v JOIN forms f ON lower(regexp_replace((CASE WHEN length(regexp_replace(nfc_normalize(v.country), '^\s+|\s+$', '', 'g')) >= 2 AND regexp_replace(nfc_normalize(v.country), '^\s+|\s+$', '', 'g') LIKE '"%"' THEN substr(regexp_replace(nfc_normalize(v.country), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(nfc_normalize(v.country), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(nfc_normalize(v.country), '^\s+|\s+$', '', 'g') END), '^\s+|\s+$', '', 'g')) = f.form
