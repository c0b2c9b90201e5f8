-- One-minute candles of history-page trades in the 90-day backfill range.
SELECT product_id, (timestamp_ms // 60000 + 1) * 60000 AS "timestamp",
       first(price ORDER BY timestamp_ms, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp_ms, seq) AS close, sum(volume) AS volume,
       sum(price * volume) / NULLIF(sum(volume), 0) AS vwap
FROM ({page_trades})
WHERE timestamp_ms BETWEEN 1714608000000 - 90 * CAST(86400000 AS BIGINT) AND 1714608000000
GROUP BY 1, 2
