-- Forward-return labels per product counted in 30 equal-width bins from min to max.
WITH t AS (
    SELECT product_id, target FROM ({forward_return})
), b AS (
    SELECT product_id, min(target) AS lo, max(target) AS hi FROM t GROUP BY product_id
), grid AS (
    SELECT product_id, lo, hi, unnest(generate_series(1, 30)) AS bin FROM b
), binned AS (
    SELECT g.product_id, g.bin
    FROM t JOIN grid g ON g.product_id = t.product_id
     AND (CASE WHEN g.hi = g.lo THEN g.bin = 1
               ELSE t.target >= g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30)
                    AND (t.target < g.lo + g.bin * ((g.hi - g.lo) / 30) OR g.bin = 30) END)
)
SELECT g.product_id, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS bin_low,
       g.lo + g.bin * ((g.hi - g.lo) / 30) AS bin_high, count(binned.bin) AS count
FROM grid g LEFT JOIN binned ON binned.product_id = g.product_id AND binned.bin = g.bin
GROUP BY ALL
