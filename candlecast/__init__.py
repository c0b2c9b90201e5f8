"""candlecast: market trade data to candles, indicators and price-change models on Spark.

The package turns raw trade feeds (topic messages, websocket frames, history
pages, CSV exports) into OHLCV and VWAP candles, keeps them in a keyed Parquet
candle table, fills gaps in the one-minute series, computes technical
indicators and forward-return labels, and trains, evaluates and applies
per-product price-change models.  Every job is a DataFrame plan: Catalyst
prunes and pushes down, shuffles happen on product and time keys, and Python
runs only in Arrow-batched pandas functions where a recursion needs it.
"""

__version__ = "0.1.0"
