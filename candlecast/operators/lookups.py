"""Point and range lookups on current candles, as scan predicates instead of key enumeration.

A lookup of the last N keys is a range predicate on ``timestamp`` (pushed into
the Parquet scan, where row-group statistics skip old data) plus a grid
predicate, so no key table is built or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.functions.timecols import DAY_MS, ms_to_timestamp


def key_range(as_of_ms: int, step_ms: int, count: int, align_ms: int | None = None) -> tuple[int, int]:
    """First and last key of ``count`` keys ``step_ms`` apart ending at ``as_of_ms`` floored to ``align_ms``."""
    align = align_ms or step_ms
    end = as_of_ms - as_of_ms % align
    return end - (count - 1) * step_ms, end


def on_key_grid(df: DataFrame, first_ms: int, last_ms: int, step_ms: int) -> DataFrame:
    """Rows whose ``timestamp`` is one of ``first, first+step, ..., last``."""
    return df.filter(F.col("timestamp").between(first_ms, last_ms)
                     & (F.pmod(F.col("timestamp") - F.lit(first_ms), F.lit(step_ms)) == 0))


def recent_candles(candles: DataFrame, as_of_ms: int, last_n_minutes: int = 30, window_sec: int = 60) -> DataFrame:
    """Candles at the last ``last_n_minutes*60 // window_sec`` window keys up to ``as_of_ms``."""
    step = window_sec * 1000
    count = last_n_minutes * 60 // window_sec
    if count <= 0:
        return candles.limit(0)
    first, last = key_range(as_of_ms, step, count)
    return on_key_grid(candles, first, last, step)


def recent_candles_aligned(candles: DataFrame, as_of_ms: int, n: int = 20, align_minutes: int | None = None) -> DataFrame:
    """``n`` one-minute keys counting back from ``as_of_ms`` floored to ``align_minutes`` minutes."""
    first, last = key_range(as_of_ms, 60_000, n, (align_minutes or n) * 60_000)
    return on_key_grid(candles, first, last, 60_000).orderBy("timestamp", "product_id")


def candles_in_range(candles: DataFrame, product_id: str, last_n_days: int, as_of_ms: int) -> DataFrame:
    """One product's candles with ``as_of - N days <= timestamp <= as_of``, ascending."""
    start = as_of_ms - last_n_days * DAY_MS
    return (candles.filter((F.col("product_id") == product_id) & F.col("timestamp").between(start, as_of_ms))
            .orderBy("timestamp"))


def latest_per_product(candles: DataFrame) -> DataFrame:
    """Newest candle of each product: its close and time (hash aggregate, no sort)."""
    return (candles.groupBy("product_id")
            .agg(F.max_by("close", "timestamp").alias("close"), F.max("timestamp").alias("timestamp"))
            .select("product_id", "timestamp", "close", ms_to_timestamp("timestamp").alias("datetime")))
