WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1), valid AS (SELECT revision_id, record_id, lower(trim(action)) AS action, trade_usd, weight_kg, quantity, revised_at
  FROM trade_revisions WHERE lower(trim(action)) IN ('update', 'delete')), latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) AS rk,
  count(*) OVER (PARTITION BY record_id) AS n_revisions FROM valid) WHERE rk = 1)
SELECT r.record_id, r.country, r.year, r.comm_code, r.commodity, r.flow,
       CASE WHEN l.action = 'update' THEN l.trade_usd ELSE r.trade_usd END AS trade_usd,
       CASE WHEN l.action = 'update' THEN l.weight_kg ELSE r.weight_kg END AS weight_kg,
       r.unit,
       CASE WHEN l.action = 'update' THEN l.quantity ELSE r.quantity END AS quantity,
       r.category, r.source_file, r.loaded_at
FROM recs r LEFT JOIN latest l ON r.record_id = l.record_id
WHERE l.action IS NULL OR l.action <> 'delete'
