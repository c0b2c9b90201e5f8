-- MFI(14) over the filled series.
WITH t AS (
    SELECT *, (high + low + close) / 3 AS tp FROM ({filled_series})
), f AS (
    SELECT *, CASE WHEN tp > lag(tp) OVER w THEN tp * volume ELSE 0.0 END AS pos,
              CASE WHEN tp < lag(tp) OVER w THEN tp * volume ELSE 0.0 END AS neg
    FROM t WINDOW w AS (PARTITION BY product_id ORDER BY "timestamp")
), s AS (
    SELECT *, sum(pos) OVER w14 AS sp, sum(neg) OVER w14 AS sn
    FROM f WINDOW w14 AS (PARTITION BY product_id ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT product_id, "timestamp",
       CASE WHEN row_index < 14 THEN NULL WHEN sp + sn < 1 THEN 0.0 ELSE 100 * sp / (sp + sn) END AS "MFI"
FROM s
