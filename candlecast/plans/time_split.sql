-- Current candles split at each product's last time minus seven days.
SELECT *, CASE WHEN "timestamp" < max("timestamp") OVER (PARTITION BY product_id) - 7 * 86400000
               THEN 'train' ELSE 'test' END AS split
FROM ({current_candles})
