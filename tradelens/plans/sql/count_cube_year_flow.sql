SELECT grouping(year) = 0 AS by_year, grouping(flow) = 0 AS by_flow, year, flow, count(*) AS n_transactions
FROM trade_records GROUP BY CUBE (year, flow)
