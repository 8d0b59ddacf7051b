SELECT coalesce(CAST(year AS VARCHAR), '') || ' ' || coalesce(flow, '') || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM trade_records GROUP BY year, flow
