-- One-minute OHLCV candles of topic trades, stamped with the window end.
WITH trades AS (
{trade_messages}
)
SELECT product_id,
       (timestamp_ms // 60000 + 1) * 60000 AS "timestamp",
       first(price ORDER BY timestamp_ms, seq) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY timestamp_ms, seq) AS close,
       sum(volume) AS volume
FROM trades
GROUP BY 1, 2
