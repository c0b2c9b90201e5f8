-- NULL counts of each candle column per product and split.
WITH s AS (
    SELECT *, CASE WHEN "timestamp" < max("timestamp") OVER (PARTITION BY product_id) - 7 * 86400000
                   THEN 'train' ELSE 'test' END AS split
    FROM ({current_candles})
), c AS (
    SELECT product_id, split, count(*) AS rows,
           count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
           count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
           count(*) FILTER (WHERE volume IS NULL) AS volume, count(*) FILTER (WHERE vwap IS NULL) AS vwap
    FROM s GROUP BY ALL
)
SELECT product_id, split, column_name, missing, rows, 100.0 * missing / rows AS pct
FROM (UNPIVOT c ON open, high, low, close, volume, vwap INTO NAME column_name VALUE missing)
