"""Ingest jobs: landed feeds to trades, topic messages, archives and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.functions.timecols import DAY_MS, utc_midnight_floor
from candlecast.operators import candle_table as table_ops
from candlecast.operators.candles import CANDLE_COLUMNS, candles_from_trades
from candlecast.plans.common import DEFAULT_AS_OF_MS, message_trades
from candlecast.session import work_dir
from candlecast.sources import archive, candle_csv, candle_messages, history_pages, live_frames
from candlecast.sources import trade_messages as tm
from candlecast.sources.tables import read_table

MESSAGE_COLUMNS = ["seq", "key", "product_id", "price", "volume", "timestamp_ms"]


def backfill_bounds(as_of_ms: int, last_n_days: int) -> tuple[int, int]:
    """``[to - N days, to]`` with ``to`` the last UTC midnight at or before ``as_of_ms`` (both inclusive)."""
    to_ms = utc_midnight_floor(as_of_ms)
    return to_ms - last_n_days * DAY_MS, to_ms


def in_backfill_range(trades: DataFrame, as_of_ms: int, last_n_days: int, products: list[str] | None) -> DataFrame:
    """Trades of ``products`` (exact ids; all when None) inside the backfill window."""
    lo, hi = backfill_bounds(as_of_ms, last_n_days)
    out = trades.filter(F.col("timestamp_ms").between(lo, hi))
    if products is not None:
        out = out.filter(F.col("product_id").isin(list(products)))
    return out


def trades_from_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trade per element of each landed trade update frame."""
    return live_frames.trades_from_frames(read_table(spark, tables_dir, "live_frames"))


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of landed frames without trades and of rejected trade elements."""
    return live_frames.frame_rejects(read_table(spark, tables_dir, "live_frames"))


def trades_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the landed history pages, boundary repeats kept."""
    return history_pages.trades_from_pages(read_table(spark, tables_dir, "history_pages"))


def trades_from_pages_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the landed history pages without the cursor's boundary repeats."""
    return history_pages.trades_from_pages(read_table(spark, tables_dir, "history_pages"), drop_boundary_repeats=True)


def error_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error pages per requested product."""
    return history_pages.error_pages(read_table(spark, tables_dir, "history_pages"))


def validate_trades(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                    out_dir: str | None = None) -> DataFrame:
    """Typed valid trades and rejected messages with a reason; both are written and read back.

    Every message is parsed once and written once, partitioned by
    ``valid``: ``valid=true`` is the table of trades and ``valid=false`` the
    quarantine, which keeps the raw value next to its reason.
    """
    out = out_dir or work_dir(spark, "validated-trades")
    messages = read_table(spark, tables_dir, "trade_messages")
    checked = tm.parse_trade_values(messages.select("message_id", "value"), "value", "message_id", as_of_ms)
    raw = F.when(~F.col("valid"), F.col("value"))
    (checked.select("message_id", "reason", *tm.TRADE_COLUMNS, raw.alias("value"), "valid")
     .write.mode("overwrite").partitionBy("valid").parquet(out))
    # The partition column comes back as text from its folder names.
    return spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean")).select(
        "message_id", "valid", "reason", *tm.TRADE_COLUMNS)


def quarantined_trades(spark: SparkSession, validated_dir: str) -> DataFrame:
    """Rejected messages of a :func:`validate_trades` run: id, raw value and reason."""
    return spark.read.parquet(validated_dir).filter(~F.col("valid")).select("message_id", "value", "reason")


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of the landed trade topic."""
    return message_trades(spark, tables_dir)


def write_trades(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the topic's trades as JSON messages keyed by product, and read the folder back."""
    path = out_dir or work_dir(spark, "trade-topic")
    tm.write_messages(tm.trades_to_messages(message_trades(spark, tables_dir)), path)
    return spark.read.parquet(path).select("seq", "key", "value")


def union_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades from live frames and history pages in one set, duplicates kept."""
    live = trades_from_frames(spark, tables_dir).select(F.lit("live").alias("source"), "*")
    hist = trades_from_pages(spark, tables_dir).select(F.lit("history").alias("source"), "*")
    return live.unionByName(hist)


def archive_trades(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed topic trades archived by UTC date and replayed from the archive."""
    path = out_dir or work_dir(spark, "trade-archive")
    archive.archive_trades(message_trades(spark, tables_dir), path)
    return archive.read_archive(spark, path)


def backfill_range(spark: SparkSession, tables_dir: str, products: list[str] | None = None,
                   last_n_days: int = 90, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Topic trades of the requested products from N days before the last midnight to it."""
    return in_backfill_range(message_trades(spark, tables_dir), as_of_ms, last_n_days, products)


def candles_from_frames(spark: SparkSession, tables_dir: str, window_sec: int = 60) -> DataFrame:
    """Live frames to OHLCV and VWAP candles."""
    return candles_from_trades(trades_from_frames(spark, tables_dir), window_sec)


def candles_from_pages(spark: SparkSession, tables_dir: str, window_sec: int = 60, last_n_days: int = 90,
                       as_of_ms: int = DEFAULT_AS_OF_MS, products: list[str] | None = None,
                       table_root: str | None = None) -> DataFrame:
    """Backfill: history pages to candles of the range, every window emitted, upserted into the table."""
    trades = in_backfill_range(trades_from_pages(spark, tables_dir), as_of_ms, last_n_days, products)
    candles = candles_from_trades(trades, window_sec)
    table = table_ops.CandleTable(spark, table_root or work_dir(spark, "candle-table"))
    table.upsert(candles, window_sec=window_sec, writer="page-backfill")
    return table.read(window_sec)


def historical_trade_producer(spark: SparkSession, tables_dir: str, last_n_days: int = 90,
                              as_of_ms: int = DEFAULT_AS_OF_MS, products: list[str] | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """History pages to trade messages of the range, written to the backfill topic folder."""
    trades = in_backfill_range(trades_from_pages(spark, tables_dir), as_of_ms, last_n_days, products)
    path = out_dir or work_dir(spark, "backfill-topic")
    messages = trades.withColumn("key", F.col("product_id")).withColumn("value", tm.message_value())
    messages.select(*MESSAGE_COLUMNS, "value").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def write_candles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every logged candle write as a JSON message keyed by product, written in write order."""
    log = table_ops.clean_candles(read_table(spark, tables_dir, "candle_log"))
    messages = candle_messages.candles_to_messages(log).orderBy("seq")
    path = out_dir or work_dir(spark, "candle-topic")
    messages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def missing_candles(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                    as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Repair the candle table: add the candles of one-minute windows that have trades but no candle, and return them.

    Candles that exist stay as they are, so a second run on the same ``table_root`` finds none.  Without one, a new table
    is made from the landed candle writes.  Trades dated after ``as_of_ms`` are left out.
    """
    table = table_ops.CandleTable(spark, table_root or work_dir(spark, "candle-table"))
    if table_root is None:
        table.upsert(read_table(spark, tables_dir, "candle_log").select(*CANDLE_COLUMNS, "window_sec", "write_seq"),
                     seq_col="write_seq", writer="candle-log")
    key = ["product_id", "timestamp"]
    candles = candles_from_trades(message_trades(spark, tables_dir, as_of_ms), 60)
    path = work_dir(spark, "missing-candles")
    candles.join(table.read(60).select(*key), key, "left_anti").write.mode("overwrite").parquet(path)
    missing = spark.read.parquet(path).select(*CANDLE_COLUMNS)
    table.upsert(missing, window_sec=60, writer="repair")
    return missing


def load_candles_csv(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """CSV candle exports into the candle table (one row per key), read back from the table."""
    candles = candle_csv.candles_from_csv(read_table(spark, tables_dir, "candle_csv"))
    table = table_ops.CandleTable(spark, table_root or work_dir(spark, "candle-table"))
    table.upsert(candles, window_sec=60, writer="csv-exports")
    return table.read(60)


def rejected_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that could not be loaded, with file, line number and reason."""
    return candle_csv.rejected_lines(read_table(spark, tables_dir, "candle_csv"))


def candle_table_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports and streamed candle writes merged by key; a streamed write wins over a CSV row."""
    stream = table_ops.current_candles(read_table(spark, tables_dir, "candle_log"), 60, on_grid=False)
    csv = candle_csv.candles_from_csv(read_table(spark, tables_dir, "candle_csv"))
    both = (stream.withColumn("__rank", F.lit(2)).withColumn("source", F.lit("stream"))
            .unionByName(csv.withColumn("__rank", F.lit(1)).withColumn("source", F.lit("csv"))))
    values = [c for c in CANDLE_COLUMNS if c not in ("product_id", "timestamp")] + ["source"]
    merged = both.groupBy("product_id", "timestamp").agg(*[F.max_by(c, "__rank").alias(c) for c in values])
    return merged.select(*CANDLE_COLUMNS, "source")
