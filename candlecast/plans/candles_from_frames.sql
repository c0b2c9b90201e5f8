-- One-minute candles of live-frame trades.
SELECT product_id, (timestamp_ms // 60000 + 1) * 60000 AS "timestamp",
       first(price ORDER BY timestamp_ms, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp_ms, seq) AS close, sum(volume) AS volume,
       sum(price * volume) / NULLIF(sum(volume), 0) AS vwap
FROM ({frame_trades}) GROUP BY 1, 2
