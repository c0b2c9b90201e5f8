-- Filled candles labelled with the close change five minutes ahead.
SELECT * FROM (
    SELECT product_id, "timestamp", open, high, low, close, volume, vwap,
           CASE WHEN close <> 0 THEN lead(close, 5) OVER w / close - 1 END AS target
    FROM ({filled_series})
    WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
) WHERE target IS NOT NULL
