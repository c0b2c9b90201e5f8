-- One-minute VWAP of topic trades; NULL when the volume sums to zero.
WITH trades AS (
{trade_messages}
)
SELECT product_id,
       (timestamp_ms // 60000 + 1) * 60000 AS "timestamp",
       sum(price * volume) / NULLIF(sum(volume), 0) AS vwap
FROM trades
GROUP BY 1, 2
