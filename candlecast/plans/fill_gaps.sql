-- Regular one-minute series per product with its UTC datetime.
SELECT product_id, "timestamp", open, high, low, close, volume, vwap,
       make_timestamp("timestamp" * 1000) AS datetime, is_filled
FROM ({filled_series})
