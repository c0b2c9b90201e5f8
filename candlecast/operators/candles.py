"""OHLCV and VWAP candles from trades, and chart data per candle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.functions.timecols import window_end_ms

CANDLE_COLUMNS = ["product_id", "timestamp", "open", "high", "low", "close", "volume", "vwap"]
CANDLE_SCHEMA_DDL = ("product_id STRING, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, "
                     "close DOUBLE, volume DOUBLE, vwap DOUBLE")


def candles_from_trades(trades: DataFrame, window_sec: int = 60, order: str = "time") -> DataFrame:
    """Tumbling-window candles per product, stamped with the window end.

    Windows are ``[k*w, (k+1)*w)`` of ``timestamp_ms``; windows without trades
    give no row.  ``open``/``close`` are the first and last price ordered by
    ``(timestamp_ms, seq)`` (``order='time'``) or by ``seq`` alone
    (``order='arrival'``, the order messages were received).  ``vwap`` is
    ``sum(price*volume)/sum(volume)``, NULL when the volume sums to zero.

    One hash exchange on ``(product_id, timestamp)`` with a map-side partial
    aggregate, so a hot product is pre-aggregated per task before shuffling.
    """
    w = window_sec * 1000
    key = F.struct("timestamp_ms", "seq") if order == "time" else F.col("seq")
    t = trades.select("product_id", "price", "volume", "timestamp_ms", "seq",
                      window_end_ms("timestamp_ms", w).alias("timestamp"))
    return t.groupBy("product_id", "timestamp").agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
    ).select(*CANDLE_COLUMNS)


def vwap_from_trades(trades: DataFrame, window_sec: int = 60) -> DataFrame:
    """Volume-weighted average price per product and window (hash aggregate only)."""
    w = window_sec * 1000
    t = trades.select("product_id", "price", "volume", window_end_ms("timestamp_ms", w).alias("timestamp"))
    return t.groupBy("product_id", "timestamp").agg(
        F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"))


def candle_direction(candles: DataFrame, window_sec: int = 60, pad_ms: int = 300_000) -> DataFrame:
    """Chart data: direction of each candle, bar width (half a window) and padded time extent.

    ``up`` if close > open, ``down`` if open > close, otherwise (also with a
    NULL side) ``flat``.  The extent is the product's first and last candle
    time padded by ``pad_ms``: a per-product aggregate joined back to the
    candles (broadcast by adaptive execution when its measured size allows).
    """
    extent = candles.groupBy("product_id").agg((F.min("timestamp") - pad_ms).alias("x_min"),
                                               (F.max("timestamp") + pad_ms).alias("x_max"))
    return candles.join(extent, "product_id").select(
        "product_id", "timestamp",
        direction_column().alias("direction"),
        F.lit(window_sec * 500).cast("bigint").alias("bar_width_ms"),
        "x_min", "x_max",
    )


def direction_column():
    return (F.when(F.col("close") > F.col("open"), "up")
            .when(F.col("open") > F.col("close"), "down")
            .otherwise("flat"))
