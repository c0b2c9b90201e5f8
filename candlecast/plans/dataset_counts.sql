-- Rows per product and split before and after filling, and labelled rows.
WITH s AS (
    SELECT *, CASE WHEN "timestamp" < max("timestamp") OVER (PARTITION BY product_id) - 7 * 86400000
                   THEN 'train' ELSE 'test' END AS split
    FROM ({current_candles})
), bounds AS (
    SELECT product_id, split, count(*) AS rows_before, min("timestamp") AS f, max("timestamp") AS l FROM s GROUP BY ALL
), grid AS (
    SELECT product_id, split, unnest(generate_series(f, l, 60000)) AS "timestamp" FROM bounds
), filled AS (
    SELECT g.product_id, g.split, g."timestamp",
           last_value(s.close IGNORE NULLS) OVER (PARTITION BY g.product_id, g.split ORDER BY g."timestamp"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
    FROM grid g LEFT JOIN s ON s.product_id = g.product_id AND s.split = g.split AND s."timestamp" = g."timestamp"
), labelled AS (
    SELECT product_id, split, close, lead(close, 5) OVER (PARTITION BY product_id, split ORDER BY "timestamp") AS ahead
    FROM filled
)
SELECT b.product_id, b.split, b.rows_before, count(*) - b.rows_before AS rows_added,
       count(*) FILTER (WHERE close <> 0 AND ahead <> 0) AS rows_labelled
FROM labelled JOIN bounds b USING (product_id, split)
GROUP BY b.product_id, b.split, b.rows_before
