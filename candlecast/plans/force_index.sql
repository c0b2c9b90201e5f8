-- FI over the filled series.
SELECT product_id, "timestamp", volume * (close - lag(close, 1) OVER w) AS "FI"
FROM ({filled_series}) WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
