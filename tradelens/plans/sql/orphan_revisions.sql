SELECT revision_id, record_id, action, revised_at FROM trade_revisions
WHERE record_id NOT IN (SELECT record_id FROM trade_records)
