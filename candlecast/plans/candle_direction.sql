-- Chart data per current candle.
SELECT product_id, "timestamp",
       CASE WHEN close > open THEN 'up' WHEN open > close THEN 'down' ELSE 'flat' END AS direction,
       CAST(30000 AS BIGINT) AS bar_width_ms,
       min("timestamp") OVER (PARTITION BY product_id) - 300000 AS x_min,
       max("timestamp") OVER (PARTITION BY product_id) + 300000 AS x_max
FROM ({current_candles})
