"""Candle-table jobs: resolving writes, views, lookups and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.functions.timecols import calendar_columns, ms_to_text, ms_to_timestamp, timestamp_to_ms
from candlecast.operators import candle_table as table_ops
from candlecast.operators import candles as candle_ops
from candlecast.operators import lookups
from candlecast.operators.candles import CANDLE_COLUMNS
from candlecast.plans.common import DEFAULT_AS_OF_MS, current_minute_candles
from candlecast.session import work_dir
from candlecast.sources.tables import read_table


def upsert_candles(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the landed candle log into the keyed candle table and read it back resolved.

    The log is appended as one batch (its ``write_seq`` orders the writes)
    and the table is compacted; the result is the newest write per ``(product_id, window_sec, timestamp)`` with NaN read as
    NULL, off-grid times kept as their own keys.
    """
    root = table_root or work_dir(spark, "candle-table")
    table = table_ops.CandleTable(spark, root).create_if_absent()
    log = read_table(spark, tables_dir, "candle_log").select(*CANDLE_COLUMNS, "window_sec", "write_seq")
    table.upsert(log, seq_col="write_seq", writer="candle-log")
    table.compact()
    return table.read(with_seq=True)


def current_candles_all_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest write per key of the landed log, every window size (no table written)."""
    return table_ops.current_candles(read_table(spark, tables_dir, "candle_log"), None, keep_seq=True)


def read_feature_view(spark: SparkSession, tables_dir: str, window_sec: int = 60,
                      name: str = "ohlcv_view", version: int = 1) -> DataFrame:
    """All rows and columns of the current candle table through a named, versioned view."""
    current = table_ops.current_candles(read_table(spark, tables_dir, "candle_log"), window_sec, on_grid=False)
    table_ops.register_feature_view(spark, current, name, version, window_sec)
    return table_ops.read_feature_view(spark, name, version, window_sec)


def candle_direction(spark: SparkSession, tables_dir: str, window_sec: int = 60) -> DataFrame:
    """Chart data per current candle: direction, bar width and padded time extent per product."""
    return candle_ops.candle_direction(current_minute_candles(spark, tables_dir, window_sec), window_sec)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week (Monday 0), hour and minute of each current one-minute candle in UTC."""
    c = current_minute_candles(spark, tables_dir)
    cal = calendar_columns("timestamp")
    return c.select("product_id", "timestamp", *[v.alias(k) for k, v in cal.items()])


def time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable time columns for every logged candle write."""
    log = read_table(spark, tables_dir, "candle_log")
    return log.select("write_seq", "timestamp",
                      ms_to_timestamp("timestamp").alias("dt"),
                      ms_to_text("timestamp").alias("date_text"),
                      timestamp_to_ms("written_at").alias("written_ms"))


def most_logged_product(spark: SparkSession, tables_dir: str) -> str:
    """The product with the most logged candle writes (ties: smallest id)."""
    row = (read_table(spark, tables_dir, "candle_log").groupBy("product_id").count()
           .orderBy(F.col("count").desc(), F.col("product_id")).first())
    return row["product_id"]


def candles_in_range(spark: SparkSession, tables_dir: str, product_id: str | None = None,
                     last_n_days: int = 120, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """One product's current one-minute candles of the last N days, ascending."""
    product = product_id or most_logged_product(spark, tables_dir)
    return lookups.candles_in_range(current_minute_candles(spark, tables_dir), product, last_n_days, as_of_ms)


def recent_candles(spark: SparkSession, tables_dir: str, last_n_minutes: int = 30,
                   as_of_ms: int = DEFAULT_AS_OF_MS, window_sec: int = 60) -> DataFrame:
    """Current candles at the most recent window keys, every product."""
    current = current_minute_candles(spark, tables_dir, window_sec, on_grid=False)
    return lookups.recent_candles(current, as_of_ms, last_n_minutes, window_sec)


def recent_candles_aligned(spark: SparkSession, tables_dir: str, n: int = 20, align_minutes: int | None = None,
                           as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The last N one-minute keys before now floored to a multiple of ``align_minutes``."""
    current = current_minute_candles(spark, tables_dir, 60, on_grid=False)
    return lookups.recent_candles_aligned(current, as_of_ms, n, align_minutes)


def dashboard_view(spark: SparkSession, tables_dir: str, n: int = 20, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Dashboard data: the last N one-minute candles per product with their direction."""
    rows = recent_candles_aligned(spark, tables_dir, n, n, as_of_ms)
    return rows.withColumn("direction", candle_ops.direction_column())


def latest_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest current one-minute candle of each product with its close and time."""
    return lookups.latest_per_product(current_minute_candles(spark, tables_dir))


def order_by_time(spark: SparkSession, tables_dir: str, window_sec: int = 60) -> DataFrame:
    """Every current candle in ascending time (then product), as a final, range-partitioned sort.

    Inside the jobs the order lives in window specifications; a total order
    is only produced for a result that is handed out, like this one.
    """
    return current_minute_candles(spark, tables_dir, window_sec).orderBy("timestamp", "product_id")
