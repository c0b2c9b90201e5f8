-- Backfill-range history trades as messages keyed by product.
SELECT seq, product_id AS key, product_id, price, volume, timestamp_ms FROM ({page_trades})
WHERE timestamp_ms BETWEEN 1714608000000 - 90 * CAST(86400000 AS BIGINT) AND 1714608000000
