-- The most-logged product's current candles of the last 120 days.
SELECT * FROM ({current_candles})
WHERE product_id = (SELECT product_id FROM candle_log GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
  AND "timestamp" BETWEEN 1714608000000 - CAST(120 AS BIGINT) * 86400000 AND 1714608000000
