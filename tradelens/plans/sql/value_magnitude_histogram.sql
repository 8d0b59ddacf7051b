SELECT year, flow, CAST(floor(log10(trade_usd)) AS INTEGER)
         - CASE WHEN pow(10.0, floor(log10(trade_usd))) > trade_usd THEN 1 ELSE 0 END
         + CASE WHEN pow(10.0, floor(log10(trade_usd)) + 1) <= trade_usd THEN 1 ELSE 0 END AS magnitude,
       count(*) AS n_rows
FROM trade_records WHERE trade_usd > 0 AND isfinite(trade_usd)
GROUP BY ALL
