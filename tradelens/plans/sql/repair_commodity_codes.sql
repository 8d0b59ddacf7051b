WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
described AS (
  SELECT lower(trim(description)) AS d, min(comm_code) AS code FROM commodity_codes
  WHERE level = 6 AND description IS NOT NULL GROUP BY d HAVING count(*) = 1),
repaired AS (
  SELECT r.record_id, r.comm_code, coalesce(l.comm_code, z.comm_code, d.code) AS repaired_code,
         CASE WHEN l.comm_code IS NOT NULL THEN 'listed' WHEN z.comm_code IS NOT NULL THEN 'zero'
              WHEN d.code IS NOT NULL THEN 'description' ELSE 'none' END AS method
  FROM recs r LEFT JOIN commodity_codes l ON l.comm_code = r.comm_code
  LEFT JOIN commodity_codes z ON length(r.comm_code) < 6 AND z.comm_code = lpad(r.comm_code, 6, '0')
  LEFT JOIN described d ON d.d = lower(trim(r.commodity)))
SELECT record_id, r.comm_code, repaired_code, c.category, method
FROM repaired r LEFT JOIN commodity_codes c ON c.comm_code = r.repaired_code
