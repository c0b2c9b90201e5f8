"""Candle jobs: trades from any feed to OHLCV and VWAP candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.operators import candles as ops
from candlecast.plans.common import current_minute_candles, message_trades


def ohlcv(spark: SparkSession, tables_dir: str, window_sec: int = 60) -> DataFrame:
    """Open, high, low, close and volume per product and tumbling window of topic trades."""
    c = ops.candles_from_trades(message_trades(spark, tables_dir), window_sec)
    return c.select("product_id", "timestamp", "open", "high", "low", "close", "volume")


def vwap(spark: SparkSession, tables_dir: str, window_sec: int = 60) -> DataFrame:
    """Volume-weighted average price per product and tumbling window of topic trades."""
    return ops.vwap_from_trades(message_trades(spark, tables_dir), window_sec)


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV and VWAP candles of topic trades."""
    return ops.candles_from_trades(message_trades(spark, tables_dir), 3600)


def resample_candles(spark: SparkSession, tables_dir: str, window_secs: tuple[int, ...] = (300, 3600)) -> DataFrame:
    """Longer candles built from the current one-minute candles, so that every product has them.

    Nulls are left out of every value; a window without a candle has no row.
    """
    minutes = current_minute_candles(spark, tables_dir)
    sized = minutes.withColumn("window_sec", F.explode(F.array(*[F.lit(w) for w in window_secs])))
    width = F.col("window_sec") * F.lit(1000)
    ends = sized.withColumn("end", F.ceil(F.col("timestamp") / width).cast("long") * width)
    at_open = F.when(F.col("open").isNotNull(), F.col("timestamp"))
    at_close = F.when(F.col("close").isNotNull(), F.col("timestamp"))
    weight = F.when(F.col("vwap").isNotNull(), F.col("volume"))
    return ends.groupBy("product_id", "window_sec", F.col("end").alias("timestamp")).agg(
        F.min_by("open", at_open).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", at_close).alias("close"), F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("vwap") * F.col("volume")), F.sum(weight)).alias("vwap"))
