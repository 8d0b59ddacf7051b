WITH uv AS (
  SELECT comm_code, unit, year, flow, sum(trade_usd) / sum(quantity) AS unit_value
  FROM trade_records
  WHERE comm_code IS DISTINCT FROM 'TOTAL' AND trade_usd IS NOT NULL AND NOT isnan(trade_usd)
    AND quantity > 0 AND NOT isnan(quantity) AND year IS NOT NULL
  GROUP BY comm_code, unit, year, flow)
SELECT a.comm_code, a.unit, a.flow, a.year, a.unit_value, b.unit_value AS prev_unit_value,
       CASE WHEN b.unit_value <> 0 THEN (a.unit_value - b.unit_value) / b.unit_value END AS change
FROM uv a LEFT JOIN uv b
  ON a.comm_code IS NOT DISTINCT FROM b.comm_code AND a.unit IS NOT DISTINCT FROM b.unit
 AND a.flow IS NOT DISTINCT FROM b.flow AND b.year = a.year - 1
