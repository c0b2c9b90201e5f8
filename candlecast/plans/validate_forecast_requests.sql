-- Forecast requests checked against markets and production models.
SELECT request_id, product_id, reason IS NULL AS accepted, reason FROM (
    SELECT r.request_id, r.product_id,
           CASE WHEN m.product_id IS NULL THEN 'unknown_product'
                WHEN NOT m.served THEN 'not_served'
                WHEN NOT EXISTS (SELECT 1 FROM model_runs x WHERE x.product_id = r.product_id AND x.status = 'production')
                THEN 'no_model' END AS reason
    FROM forecast_requests r LEFT JOIN markets m ON m.product_id = r.product_id
)
