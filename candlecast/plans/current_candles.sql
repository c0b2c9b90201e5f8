-- Current one-minute candles: newest write per (product_id, timestamp) of
-- window_sec 60, NaN read as NULL, timestamps off the minute grid dropped.
SELECT product_id, "timestamp", open, high, low, close, volume, vwap
FROM (
    SELECT product_id, "timestamp",
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap,
           row_number() OVER (PARTITION BY product_id, "timestamp" ORDER BY write_seq DESC) AS rn
    FROM candle_log
    WHERE window_sec = 60 AND "timestamp" % 60000 = 0
)
WHERE rn = 1
