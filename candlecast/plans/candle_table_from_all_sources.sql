-- Streamed candle writes and CSV rows merged by key; the streamed write wins.
SELECT product_id, "timestamp", open, high, low, close, volume, vwap, 'stream' AS source FROM ({current_candles_any})
UNION ALL
SELECT c.product_id, c."timestamp", c.open, c.high, c.low, c.close, c.volume, c.vwap, 'csv' AS source
FROM ({csv_candles}) c
WHERE NOT EXISTS (SELECT 1 FROM candle_log s WHERE s.window_sec = 60 AND s.product_id = c.product_id
                  AND s."timestamp" = c."timestamp")
