"""Forecast records: the predicted change applied to the latest candle of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.functions.timecols import ms_to_text

FORECAST_COLUMNS = ["product_id", "price_change_prediction", "price_prediction", "current_price",
                    "current_ts_ms", "current_ts", "predicted_ts"]


def forecast_columns(latest: DataFrame, prediction_window_sec: int = 300) -> DataFrame:
    """Seven-field forecast per row of ``product_id, timestamp, close, price_change_prediction``.

    ``price_prediction = close * (1 + change)``; the predicted time is the
    candle time plus the horizon; both times are ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    change = F.col("price_change_prediction")
    return latest.select(
        "product_id", change.alias("price_change_prediction"),
        (F.col("close") * (F.lit(1.0) + change)).alias("price_prediction"),
        F.col("close").alias("current_price"),
        F.col("timestamp").alias("current_ts_ms"),
        ms_to_text("timestamp").alias("current_ts"),
        ms_to_text(F.col("timestamp") + F.lit(prediction_window_sec * 1000)).alias("predicted_ts"),
    )
