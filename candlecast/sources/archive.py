"""Date-partitioned Parquet archive of parsed trades, for replay."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.sources.trade_messages import TRADE_COLUMNS


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``date``, the UTC calendar date of ``timestamp_ms``."""
    return trades.select(F.to_date(F.timestamp_millis("timestamp_ms")).alias("date"), *TRADE_COLUMNS)


def archive_trades(trades: DataFrame, path: str) -> None:
    """Merge trades by ``seq`` into an archive partitioned by date.

    A trade archived before under the same ``seq`` and date is replaced; all others stay.  So a few late
    trades can be added to a full date, and a repeated run leaves the archive unchanged.  Only the dates
    of ``trades`` are rewritten, each moved into place once it is complete.  One writer at a time.
    """
    new = with_trade_date(trades)
    try:
        held = trades.sparkSession.read.parquet(path).select("date", *TRADE_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        same_dates = held.join(new.select("date").distinct(), "date", "left_semi")
        new = new.unionByName(same_dates.join(new.select("date", "seq"), ["date", "seq"], "left_anti"))
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_archive(spark: SparkSession, path: str, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Replay archived trades; date bounds prune partitions."""
    df = spark.read.parquet(path)
    if start_date:
        df = df.filter(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date:
        df = df.filter(F.col("date") <= F.lit(end_date).cast("date"))
    return df.select("date", *TRADE_COLUMNS)
