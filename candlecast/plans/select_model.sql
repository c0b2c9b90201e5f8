-- Newest production run per product under the registry naming rule.
SELECT product_id, run_id, version, ohlc_window_sec, prediction_window_sec, features_to_use, model_path FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY version DESC, created_at DESC, run_id DESC) AS rn
    FROM model_runs
    WHERE status = 'production' AND model_name = replace(product_id, '/', '_') || '_price_change_predictor'
) WHERE rn = 1
