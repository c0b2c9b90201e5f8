-- Current one-minute candles filled to every minute per product; row_index
-- counts from each product's first minute.
WITH cur AS (
{current_candles}
), bounds AS (
    SELECT product_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM cur GROUP BY product_id
), grid AS (
    SELECT product_id, first_ts, unnest(generate_series(first_ts, last_ts, 60000)) AS "timestamp" FROM bounds
), joined AS (
    SELECT g.product_id, g."timestamp", g.first_ts, c.open, c.high, c.low, c.volume, c.vwap,
           c."timestamp" IS NULL AS is_filled,
           last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.product_id ORDER BY g."timestamp"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
    FROM grid g LEFT JOIN cur c ON c.product_id = g.product_id AND c."timestamp" = g."timestamp"
)
SELECT product_id, "timestamp",
       coalesce(open, close) AS open, coalesce(high, close) AS high, coalesce(low, close) AS low, close,
       coalesce(volume, 0.0) AS volume, coalesce(vwap, close) AS vwap, is_filled,
       ("timestamp" - first_ts) // 60000 AS row_index
FROM joined
