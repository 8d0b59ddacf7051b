WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1)
SELECT comm_code, unit, count(*) AS n_rows, sum(quantity * weight_kg) / sum(weight_kg * weight_kg) AS ratio
FROM recs
WHERE comm_code IS DISTINCT FROM 'TOTAL' AND unit IS DISTINCT FROM 'No Quantity'
  AND quantity > 0 AND NOT isnan(quantity) AND weight_kg > 0 AND NOT isnan(weight_kg)
GROUP BY comm_code, unit HAVING count(*) >= 2
