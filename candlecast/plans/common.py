"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlecast.operators.candle_table import current_candles
from candlecast.sources.tables import read_table
from candlecast.sources.trade_messages import trades_from_messages

# The fixed clock used when a job is run over landed history: 2024-05-02 00:00 UTC.
DEFAULT_AS_OF_MS = 1_714_608_000_000


def message_trades(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Trades parsed from the landed trade topic (``seq`` is the message id)."""
    return trades_from_messages(read_table(spark, tables_dir, "trade_messages"), as_of_ms=as_of_ms)


def current_minute_candles(spark: SparkSession, tables_dir: str, window_sec: int = 60,
                           on_grid: bool = True) -> DataFrame:
    """Current candles of one window size from the landed log of candle writes."""
    return current_candles(read_table(spark, tables_dir, "candle_log"), window_sec, on_grid=on_grid)
