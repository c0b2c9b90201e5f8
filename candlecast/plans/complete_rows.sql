-- Filled rows where every default-period feature is defined.
SELECT product_id, "timestamp", row_index, close FROM (
    SELECT *, lag(close, 5) OVER (PARTITION BY product_id ORDER BY "timestamp") AS prev5
    FROM ({filled_series})
) WHERE row_index >= 33 AND prev5 <> 0
