-- MOM(10) over the filled series.
SELECT product_id, "timestamp", close - lag(close, 10) OVER w AS "MOM"
FROM ({filled_series}) WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
