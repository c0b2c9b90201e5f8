-- Three expanding folds per product over its filled grid, no gap.
WITH g AS (
    SELECT product_id, "timestamp", row_index AS r,
           max(row_index) OVER (PARTITION BY product_id) + 1 AS n
    FROM ({filled_series})
), f AS (SELECT *, n // 4 AS m FROM g), folds AS (SELECT unnest([0, 1, 2]) AS fold)
SELECT product_id, fold, "timestamp", 'test' AS role FROM f, folds
WHERE m > 0 AND r >= n - (3 - fold) * m AND r <= n - (3 - fold - 1) * m - 1
UNION ALL
SELECT product_id, fold, "timestamp", 'train' AS role FROM f, folds
WHERE m > 0 AND r < n - (3 - fold) * m
