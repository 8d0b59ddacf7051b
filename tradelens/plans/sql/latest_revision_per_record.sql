WITH valid AS (SELECT revision_id, record_id, lower(trim(action)) AS action, trade_usd, weight_kg, quantity, revised_at
  FROM trade_revisions WHERE lower(trim(action)) IN ('update', 'delete')), latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) AS rk,
  count(*) OVER (PARTITION BY record_id) AS n_revisions FROM valid) WHERE rk = 1)
SELECT record_id, revision_id, action, trade_usd, weight_kg, quantity, revised_at, n_revisions FROM latest
