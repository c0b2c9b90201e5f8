-- Zero-change baseline MAE per product and split, each split filled on its own,
-- over labelled rows whose default features are complete.
WITH s AS (
    SELECT *, CASE WHEN "timestamp" < max("timestamp") OVER (PARTITION BY product_id) - 7 * 86400000
                   THEN 'train' ELSE 'test' END AS split
    FROM ({current_candles})
), bounds AS (
    SELECT product_id, split, min("timestamp") AS f, max("timestamp") AS l FROM s GROUP BY ALL
), grid AS (
    SELECT product_id, split, f, unnest(generate_series(f, l, 60000)) AS "timestamp" FROM bounds
), filled AS (
    SELECT g.product_id, g.split, g."timestamp", (g."timestamp" - g.f) // 60000 AS r,
           last_value(s.close IGNORE NULLS) OVER (PARTITION BY g.product_id, g.split ORDER BY g."timestamp"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
    FROM grid g LEFT JOIN s ON s.product_id = g.product_id AND s.split = g.split AND s."timestamp" = g."timestamp"
), labelled AS (
    SELECT product_id, split, r,
           CASE WHEN close <> 0 THEN lead(close, 5) OVER w / close - 1 END AS target,
           lag(close, 5) OVER w AS back
    FROM filled
    WINDOW w AS (PARTITION BY product_id, split ORDER BY "timestamp")
)
SELECT product_id, split, avg(abs(target)) AS baseline_mae, count(*) AS n
FROM labelled
WHERE target IS NOT NULL AND r >= 33 AND back <> 0
GROUP BY product_id, split
