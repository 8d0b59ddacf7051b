WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
model AS (
  SELECT comm_code, unit, sum(quantity * weight_kg) / sum(weight_kg * weight_kg) AS ratio
  FROM recs
  WHERE comm_code IS DISTINCT FROM 'TOTAL' AND unit IS DISTINCT FROM 'No Quantity'
    AND quantity > 0 AND NOT isnan(quantity) AND weight_kg > 0 AND NOT isnan(weight_kg)
  GROUP BY comm_code, unit HAVING count(*) >= 2)
SELECT r.record_id, r.comm_code, r.unit, r.weight_kg, m.ratio * r.weight_kg AS imputed_quantity
FROM recs r JOIN model m ON r.comm_code IS NOT DISTINCT FROM m.comm_code AND r.unit IS NOT DISTINCT FROM m.unit
WHERE (r.quantity IS NULL OR isnan(r.quantity)) AND r.unit IS DISTINCT FROM 'No Quantity'
  AND r.comm_code IS DISTINCT FROM 'TOTAL' AND r.weight_kg > 0 AND NOT isnan(r.weight_kg)
