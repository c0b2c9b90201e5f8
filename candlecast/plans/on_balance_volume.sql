-- OBV over the filled series.
SELECT product_id, "timestamp", sum(sv) OVER (PARTITION BY product_id ORDER BY "timestamp"
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "OBV"
FROM (
    SELECT *, CASE WHEN row_index = 0 THEN volume
                   WHEN close > lag(close) OVER w THEN volume
                   WHEN close < lag(close) OVER w THEN -volume ELSE 0.0 END AS sv
    FROM ({filled_series}) WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
)
