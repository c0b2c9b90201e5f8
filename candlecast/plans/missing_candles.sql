-- Candles of one-minute windows that have topic trades but no written candle.
WITH trades AS (
{trade_messages}
), candles AS (
    SELECT product_id, (timestamp_ms // 60000 + 1) * 60000 AS "timestamp",
           first(price ORDER BY timestamp_ms, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY timestamp_ms, seq) AS close, sum(volume) AS volume,
           CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
    FROM trades
    WHERE timestamp_ms <= 1714608000000
    GROUP BY 1, 2
)
SELECT * FROM candles c
WHERE NOT EXISTS (SELECT 1 FROM candle_log l
                  WHERE l.window_sec = 60 AND l.product_id = c.product_id AND l."timestamp" = c."timestamp")
