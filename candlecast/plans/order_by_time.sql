-- Current one-minute candles in ascending time, then product.
SELECT * FROM ({current_candles}) ORDER BY "timestamp", product_id
