WITH forms AS (SELECT DISTINCT lower(regexp_replace((CASE WHEN length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) >= 2 AND regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') LIKE '"%"' THEN substr(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') END), '^\s+|\s+$', '', 'g')) AS form FROM country_areas)
SELECT country, count(*) AS n_rows FROM trade_records
WHERE country IS NOT NULL AND lower(regexp_replace((CASE WHEN length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) >= 2 AND regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') LIKE '"%"' THEN substr(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g') END), '^\s+|\s+$', '', 'g')) NOT IN (SELECT form FROM forms)
GROUP BY country
