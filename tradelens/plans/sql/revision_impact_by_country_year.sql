WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
valid AS (SELECT revision_id, record_id, lower(trim(action)) AS action, trade_usd, revised_at
  FROM trade_revisions WHERE lower(trim(action)) IN ('update', 'delete')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) AS rk FROM valid) WHERE rk = 1),
j AS (
  SELECT r.country, r.year, r.flow, l.action,
         CASE WHEN isnan(r.trade_usd) THEN NULL ELSE r.trade_usd END AS old_usd,
         CASE WHEN l.action = 'delete' THEN NULL
              WHEN l.action = 'update' THEN CASE WHEN isnan(l.trade_usd) THEN NULL ELSE l.trade_usd END
              ELSE CASE WHEN isnan(r.trade_usd) THEN NULL ELSE r.trade_usd END END AS new_usd
  FROM recs r LEFT JOIN latest l ON r.record_id = l.record_id)
SELECT country, year, flow, count(*) AS n_records,
       count(CASE WHEN action = 'update' THEN 1 END) AS n_updated,
       count(CASE WHEN action = 'delete' THEN 1 END) AS n_deleted,
       coalesce(sum(old_usd), 0) AS loaded_usd, coalesce(sum(new_usd), 0) AS corrected_usd,
       coalesce(sum(new_usd), 0) - coalesce(sum(old_usd), 0) AS delta_usd
FROM j GROUP BY country, year, flow
