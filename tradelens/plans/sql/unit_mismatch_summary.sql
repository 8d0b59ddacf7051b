SELECT t.comm_code, c.unit AS expected_unit, t.unit, count(*) AS n_rows
FROM trade_records t JOIN commodity_codes c ON t.comm_code = c.comm_code
WHERE c.unit IS NOT NULL AND (t.unit IS NULL OR t.unit <> c.unit)
GROUP BY t.comm_code, c.unit, t.unit
