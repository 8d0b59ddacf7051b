WITH recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn_ FROM trade_records) WHERE rn_ = 1),
v AS (SELECT record_id, comm_code, unit, trade_usd FROM recs
      WHERE comm_code IS DISTINCT FROM 'TOTAL' AND trade_usd IS NOT NULL AND NOT isnan(trade_usd)),
m AS (SELECT comm_code, unit, median(trade_usd) AS median_usd FROM v GROUP BY comm_code, unit),
d AS (SELECT v.*, m.median_usd, abs(v.trade_usd - m.median_usd) AS dev
      FROM v JOIN m ON v.comm_code IS NOT DISTINCT FROM m.comm_code AND v.unit IS NOT DISTINCT FROM m.unit),
mad AS (SELECT comm_code, unit, median(dev) AS mad_usd FROM d GROUP BY comm_code, unit)
SELECT d.record_id, d.comm_code, d.unit, d.trade_usd, d.median_usd, mad.mad_usd, d.dev / (1.4826 * mad.mad_usd) AS score
FROM d JOIN mad ON d.comm_code IS NOT DISTINCT FROM mad.comm_code AND d.unit IS NOT DISTINCT FROM mad.unit
WHERE mad.mad_usd > 0 AND d.dev / (1.4826 * mad.mad_usd) > 5
