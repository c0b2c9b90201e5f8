-- Newest write per (product_id, window_sec, timestamp), NaN read as NULL.
SELECT window_sec, product_id, "timestamp", open, high, low, close, volume, vwap, write_seq FROM (
    SELECT window_sec, product_id, "timestamp",
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap, write_seq,
           row_number() OVER (PARTITION BY product_id, window_sec, "timestamp" ORDER BY write_seq DESC) AS rn
    FROM candle_log
) WHERE rn = 1
