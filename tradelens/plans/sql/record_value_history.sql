WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1), valid AS (SELECT revision_id, record_id, lower(trim(action)) AS action, trade_usd, weight_kg, quantity, revised_at
  FROM trade_revisions WHERE lower(trim(action)) IN ('update', 'delete')),
versions AS (
  SELECT record_id, 0 AS version, trade_usd, weight_kg, quantity, false AS deleted, loaded_at AS valid_from FROM recs
  UNION ALL
  SELECT v.record_id, CAST(row_number() OVER (PARTITION BY v.record_id ORDER BY v.revised_at, v.revision_id) AS INTEGER),
         CASE WHEN v.action = 'update' THEN v.trade_usd END, CASE WHEN v.action = 'update' THEN v.weight_kg END,
         CASE WHEN v.action = 'update' THEN v.quantity END, v.action = 'delete', v.revised_at
  FROM valid v WHERE v.record_id IN (SELECT record_id FROM recs))
SELECT record_id, CAST(version AS INTEGER) AS version, trade_usd, weight_kg, quantity, deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY record_id ORDER BY version) AS valid_to
FROM versions
