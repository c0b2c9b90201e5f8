-- ROC(10) over the filled series; 0 when the earlier close is 0.
SELECT product_id, "timestamp",
       CASE WHEN lag(close, 10) OVER w = 0 THEN 0.0 ELSE 100 * (close / lag(close, 10) OVER w - 1) END AS "ROC"
FROM ({filled_series}) WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
