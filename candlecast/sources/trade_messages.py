"""Trade topic messages: parsing, validation and publishing.

A trade message is JSON ``{"product_id", "price", "volume", "timestamp_ms"}``
keyed by product.  Numbers may arrive as JSON numbers or as text holding a
number.  Parsing goes through Spark's ``VARIANT`` type, so each field's JSON
type is known exactly and no row ever raises: malformed input only sets a
reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_COLUMNS = ["product_id", "price", "volume", "timestamp_ms", "seq"]
TRADE_SCHEMA_DDL = "product_id STRING, price DOUBLE, volume DOUBLE, timestamp_ms BIGINT, seq BIGINT"

# Characters JSON allows around a value.
JSON_SPACE = " \t\n\r"

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Reject reasons, in the order the checks are applied.
REASONS = ("unparsable", "missing_field", "bad_type", "bad_time")


def _field_text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _number(name: str, as_type: str) -> Column:
    """Text that holds a plain decimal number; Spark's cast alone would take NaN, Infinity and 1.5f too."""
    return F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast(as_type))


def parse_trade_values(df: DataFrame, value_col: str = "value", seq_col: str = "message_id",
                       as_of_ms: int | None = None) -> DataFrame:
    """Add ``valid``, ``reason`` and the four typed trade fields plus ``seq`` to ``df``.

    ``reason`` is the first failing check: not a JSON object, a field missing
    or null, a field of the wrong type (product not text, a number that does
    not read as one), and the time not a whole number of ms in
    ``[0, as_of_ms]`` (no upper bound when ``as_of_ms`` is None).  Typed
    fields are NULL on rejected rows.

    The work is staged in projections that each compute their columns once:
    the JSON text is parsed once per row, every field is looked up once, and
    the checks read those columns.  (Catalyst keeps the stages apart because
    each parsed value is used more than once.)
    """
    v = F.col("__v")
    parsed = df.select("*", F.try_parse_json(F.col(value_col)).alias("__v"))
    fields = parsed.select(
        "*",
        (v.isNotNull() & F.ltrim(F.col(value_col), F.lit(JSON_SPACE)).startswith("{")).alias("__obj"),
        _field_text(v, "product_id").alias("__pid"),
        _field_text(v, "price").alias("__price_t"),
        _field_text(v, "volume").alias("__volume_t"),
        _field_text(v, "timestamp_ms").alias("__ts_t"),
        (F.schema_of_variant(F.try_variant_get(v, "$.product_id", "variant")) == F.lit("STRING")).alias("__pid_text"),
    ).drop("__v")
    typed = fields.select(
        "*",
        _number("__price_t", "double").alias("__price"),
        _number("__volume_t", "double").alias("__volume"),
        _number("__ts_t", "decimal(38,9)").alias("__ts"),
    )
    missing = (F.col("__pid").isNull() | F.col("__price_t").isNull() | F.col("__volume_t").isNull()
               | F.col("__ts_t").isNull())
    bad_type = (~F.coalesce(F.col("__pid_text"), F.lit(False)) | F.col("__price").isNull()
                | F.col("__volume").isNull() | F.col("__ts").isNull())
    time_ok = (F.col("__ts") == F.floor(F.col("__ts"))) & (F.col("__ts") >= 0)
    if as_of_ms is not None:
        time_ok = time_ok & (F.col("__ts") <= F.lit(as_of_ms))
    reason = (F.when(~F.col("__obj"), "unparsable")
              .when(missing, "missing_field")
              .when(bad_type, "bad_type")
              .when(~time_ok, "bad_time"))
    checked = typed.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    keep = [c for c in df.columns]
    return checked.select(
        *keep,
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("__pid")).alias("product_id"),
        F.when(valid, F.col("__price")).alias("price"),
        F.when(valid, F.col("__volume")).alias("volume"),
        F.when(valid, F.col("__ts").cast("bigint")).alias("timestamp_ms"),
        F.when(valid, F.col(seq_col).cast("bigint")).alias("seq"),
    )


def valid_trades(parsed: DataFrame) -> DataFrame:
    """The typed trades of parsed messages, rejected ones left out.

    Rows are kept by exploding a one-element array on valid rows (and an
    empty one otherwise) instead of a filter, so the optimizer cannot move
    the check below the parsing projections and repeat the parse there.
    """
    kept = F.when(F.col("valid"), F.array(F.struct(*TRADE_COLUMNS)))
    return parsed.select(F.inline(kept)).select(*TRADE_COLUMNS)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """``message_id``, ``value`` and ``reason`` of the rejected ones of parsed messages.

    They are kept as in :func:`valid_trades`, so that every message is parsed once.
    """
    kept = F.when(~F.col("valid"), F.array(F.struct("message_id", "value", "reason")))
    return parsed.select(F.inline(kept)).select("message_id", "value", "reason")


def trades_from_messages(messages: DataFrame, value_col: str = "value", seq_col: str = "message_id",
                         as_of_ms: int | None = None) -> DataFrame:
    """Typed trades from topic messages; rejected messages are left out.

    Repeated messages stay repeated: retries are real input to the candle job
    and are counted, never deduplicated by value.
    """
    base = messages.select(value_col, seq_col)
    return valid_trades(parse_trade_values(base, value_col, seq_col, as_of_ms))


def validate_trade_messages(messages: DataFrame, as_of_ms: int) -> DataFrame:
    """One row per message: ``message_id, valid, reason`` and the typed fields."""
    parsed = parse_trade_values(messages.select("message_id", "value"), "value", "message_id", as_of_ms)
    return parsed.select("message_id", "valid", "reason", *TRADE_COLUMNS)


def message_value() -> Column:
    """The JSON text of a trade message."""
    return F.to_json(F.struct("product_id", "price", "volume", "timestamp_ms"))


def trades_to_messages(trades: DataFrame) -> DataFrame:
    """Trades as topic messages: ``seq``, ``key`` = product and a JSON ``value``.

    The value holds exactly product_id, price, volume and timestamp_ms as JSON
    text and numbers, so parsing it back returns the same four values.
    """
    return trades.select(F.col("seq"), F.col("product_id").alias("key"), message_value().alias("value"))


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                   options: dict | None = None) -> None:
    """Publish messages to a folder (Parquet or JSON lines) or, with ``fmt='kafka'``, a topic.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` in ``options``;
    the connector jar must be on the cluster's class path.
    """
    if fmt == "kafka":
        (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").options(**(options or {})).save())
        return
    writer = messages.write.mode(mode)
    if options:
        writer = writer.options(**options)
    writer.format(fmt).save(path)
