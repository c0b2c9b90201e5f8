"""Producers: landed feeds to trade messages on a topic (or a folder standing in for it)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlecast.sources import live_frames
from candlecast.streaming.candles import run_to_completion

LIVE_FRAME_SCHEMA = "frame_id BIGINT, conn_id BIGINT, received_at TIMESTAMP, payload STRING"


def frames_to_messages(frames: DataFrame) -> DataFrame:
    """Trade messages of trade update frames: ``seq, key, product_id, price, volume, timestamp_ms, value``."""
    trades = live_frames.trades_from_frames(frames)
    value = F.to_json(F.struct("product_id", "price", "volume", "timestamp_ms"))
    return trades.select("seq", F.col("product_id").alias("key"), "product_id", "price", "volume",
                         "timestamp_ms", value.alias("value"))


def live_trade_producer(frames: DataFrame, topic_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream landed frames to trade messages in the topic folder (append, checkpointed)."""
    writer = (frames_to_messages(frames).writeStream.format("parquet").option("path", topic_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    return run_to_completion(query) if available_now else query
