-- Newest current candle of each product.
SELECT product_id, max("timestamp") AS "timestamp", arg_max(close, "timestamp") AS close,
       make_timestamp(max("timestamp") * 1000) AS datetime
FROM ({current_candles}) GROUP BY product_id
