-- ULTOSC(7, 14, 28) over the filled series.
WITH t AS (
    SELECT *, CASE WHEN row_index > 0 THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr,
              CASE WHEN row_index > 0 THEN close - least(low, lag(close) OVER w) END AS bp
    FROM ({filled_series}) WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
), s AS (
    SELECT *, sum(bp) OVER w7 AS b7, sum(tr) OVER w7 AS t7, sum(bp) OVER w14 AS b14, sum(tr) OVER w14 AS t14,
              sum(bp) OVER w28 AS b28, sum(tr) OVER w28 AS t28
    FROM t
    WINDOW w7 AS (PARTITION BY product_id ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY product_id ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w28 AS (PARTITION BY product_id ORDER BY "timestamp" ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
)
SELECT product_id, "timestamp",
       CASE WHEN row_index >= 28 THEN 100 * (4 * CASE WHEN t7 = 0 THEN 0 ELSE b7 / t7 END
                                            + 2 * CASE WHEN t14 = 0 THEN 0 ELSE b14 / t14 END
                                            + CASE WHEN t28 = 0 THEN 0 ELSE b28 / t28 END) / 7 END AS "ULTOSC"
FROM s
