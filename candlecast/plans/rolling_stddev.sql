-- STDDEV(5, 1) over the filled series.
SELECT product_id, "timestamp",
       CASE WHEN row_index < 4 THEN NULL WHEN v < 1e-8 THEN 0.0 ELSE sqrt(v) END AS "STDDEV"
FROM (SELECT *, var_pop(close) OVER (PARTITION BY product_id ORDER BY "timestamp"
                                     ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS v
      FROM ({filled_series}))
