"""Structured Streaming jobs: trade stream to candles to the candle table, and producers.

Every job takes a streaming DataFrame (a file or Kafka source the caller
opened), a sink folder and a checkpoint folder, so the same code runs on a
topic in production and on landed files in tests.  Event time comes from the
payload; watermarks bound state; writes into the candle table go through
``foreachBatch`` keyed by the micro-batch id, so a replayed batch after a
restart rewrites the same rows and never duplicates them.
"""
