-- Strict improvement over the baseline, and whole-candle horizons.
SELECT run_id, product_id, coalesce(test_mae < baseline_test_mae, false) AS promoted,
       coalesce(ohlc_window_sec > 0 AND prediction_window_sec % ohlc_window_sec = 0, false) AS horizon_ok
FROM model_runs
