SELECT year, flow, count(*) AS n_transactions FROM trade_records GROUP BY year, flow
