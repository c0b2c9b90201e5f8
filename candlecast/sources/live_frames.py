"""Landed websocket frames to trades.

A frame is JSON ``{"channel", "type", "data": [{symbol, price, qty, timestamp, ...}]}``.
Only ``channel='trade'`` and ``type='update'`` frames carry new trades;
heartbeats, status messages, subscription acknowledgements and snapshots of
older trades are dropped.  Every element becomes one trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.functions.timecols import iso_to_ms
from candlecast.sources.trade_messages import TRADE_COLUMNS

# Numbers are read as text first so that a malformed element is rejected, never an error.
FRAME_SCHEMA = ("channel STRING, type STRING, "
                "data ARRAY<STRUCT<symbol: STRING, price: STRING, qty: STRING, timestamp: STRING>>")


def frame_elements(frames: DataFrame) -> DataFrame:
    """One row per element of each trade update frame, typed; unreadable fields are NULL."""
    parsed = frames.select("frame_id", F.from_json("payload", FRAME_SCHEMA).alias("f"))
    updates = parsed.filter((F.col("f.channel") == "trade") & (F.col("f.type") == "update"))
    el = updates.select("frame_id", F.posexplode("f.data").alias("pos", "e"))
    return el.select(
        "frame_id", "pos",
        F.col("e.symbol").alias("product_id"),
        F.col("e.price").try_cast("double").alias("price"),
        F.col("e.qty").try_cast("double").alias("volume"),
        iso_to_ms(F.col("e.timestamp")).alias("timestamp_ms"),
        (F.col("frame_id") * 1000 + F.col("pos")).alias("seq"),
    )


def trades_from_frames(frames: DataFrame) -> DataFrame:
    """Trades of trade update frames; elements with a NULL or unreadable field are left out.

    ``seq = frame_id * 1000 + position``.  Identical trades in different
    frames are all kept.
    """
    el = frame_elements(frames)
    complete = F.col("product_id").isNotNull() & F.col("price").isNotNull() & \
        F.col("volume").isNotNull() & F.col("timestamp_ms").isNotNull()
    return el.filter(complete).select(*TRADE_COLUMNS)


def frame_rejects(frames: DataFrame) -> DataFrame:
    """One row: frames that carry no trades, and trade elements rejected for a NULL or unreadable field."""
    parsed = frames.select(F.from_json("payload", FRAME_SCHEMA).alias("f"))
    kept = F.coalesce((F.col("f.channel") == "trade") & (F.col("f.type") == "update"), F.lit(False))
    bad = F.size(F.filter(F.coalesce(F.col("f.data"), F.array()), lambda e: (
        e["symbol"].isNull() | e["price"].try_cast("double").isNull() | e["qty"].try_cast("double").isNull()
        | F.try_to_timestamp(e["timestamp"]).isNull())))
    return parsed.agg(F.count_if(~kept).alias("frames_without_trades"),
                      F.coalesce(F.sum(F.when(kept, bad)), F.lit(0)).cast("bigint").alias("rejected_elements"))
