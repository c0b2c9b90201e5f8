"""Headed CSV candle exports, landed one row per line (``file_name, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlecast.operators.candles import CANDLE_COLUMNS

HEADER = "timestamp,open,high,low,close,product_id,volume,vwap"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def parse_candle_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header line with its typed fields and a reject ``reason`` (NULL if valid).

    A trailing CR and surrounding spaces are removed first.  A data line has
    8 comma-separated fields; the product may be double-quoted; vwap ``nan``
    or empty reads as NULL.
    """
    text = F.trim(F.regexp_replace(F.col("line"), "\r$", ""))
    df = lines.select("file_name", "line_no", "line", text.alias("__t"))
    df = df.filter((F.col("__t") != "") & (F.col("__t") != HEADER))
    df = df.withColumn("__f", F.split("__t", ","))
    f = F.col("__f")
    vwap_text = F.trim(f[7])
    vwap_null = F.lower(vwap_text).isin("nan", "")
    typed = df.select(
        "file_name", "line_no", "line", F.size(f).alias("__n"),
        F.when(F.trim(f[0]).rlike(INTEGER), F.trim(f[0]).try_cast("bigint")).alias("timestamp"),
        _number(F.trim(f[1])).alias("open"), _number(F.trim(f[2])).alias("high"),
        _number(F.trim(f[3])).alias("low"), _number(F.trim(f[4])).alias("close"),
        F.regexp_replace(f[5], '^"(.*)"$', "$1").alias("product_id"),
        _number(F.trim(f[6])).alias("volume"),
        F.when(vwap_null, F.lit(None).cast("double")).otherwise(_number(vwap_text)).alias("vwap"),
        vwap_null.alias("__vwap_null"),
    )
    unreadable = (F.col("timestamp").isNull() | F.col("open").isNull() | F.col("high").isNull() |
                  F.col("low").isNull() | F.col("close").isNull() | F.col("volume").isNull() |
                  F.col("product_id").isNull() | (F.col("vwap").isNull() & ~F.col("__vwap_null")))
    reason = F.when(F.col("__n") != 8, "field_count").when(unreadable, "unreadable_number")
    return typed.withColumn("reason", reason).drop("__n", "__vwap_null")


def candles_from_csv(lines: DataFrame) -> DataFrame:
    """One candle per ``(product_id, timestamp)``: the last file name wins, then the highest line."""
    valid = parse_candle_lines(lines).filter(F.col("reason").isNull())
    latest = Window.partitionBy("product_id", "timestamp").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return (valid.withColumn("__rn", F.row_number().over(latest)).filter(F.col("__rn") == 1)
            .select(*CANDLE_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither header, empty nor a readable candle, with the reason."""
    return parse_candle_lines(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
