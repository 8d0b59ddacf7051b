SELECT country, count(*) AS n_transactions
FROM trade_records WHERE country = 'Brazil' GROUP BY country
