SELECT flow, commodity, count(*) AS n_transactions
FROM trade_records WHERE year = 2016 GROUP BY flow, commodity
