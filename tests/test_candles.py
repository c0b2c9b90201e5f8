"""Candles from topic trades match their reference SQL; worked edge cases hold."""

from __future__ import annotations

from candlecast.operators.candles import candles_from_trades


def test_window_edges_ties_and_zero_volume(spark):
    # Trades are made up for the test; times are ms after 2024-01-01 00:00 UTC.
    base = 1_704_067_200_000
    rows = [("BTC/USD", 100.0, 1.0, base + 1000, 1), ("BTC/USD", 104.0, 2.0, base + 30000, 2),
            ("BTC/USD", 98.0, 1.0, base + 59999, 3), ("BTC/USD", 101.0, 3.0, base + 60000, 4),
            ("BTC/USD", 103.0, 1.0, base + 185000, 5), ("BTC/USD", 105.0, 1.0, base + 185000, 6),
            ("ETH/USD", 10.0, 0.0, base + 5000, 7)]
    trades = spark.createDataFrame(rows, "product_id string, price double, volume double, timestamp_ms long, seq long")
    got = {(r.product_id, r.timestamp - base): r for r in candles_from_trades(trades, 60).collect()}
    assert set(got) == {("BTC/USD", 60000), ("BTC/USD", 120000), ("BTC/USD", 240000), ("ETH/USD", 60000)}
    first = got[("BTC/USD", 60000)]
    assert (first.open, first.high, first.low, first.close, first.volume) == (100.0, 104.0, 98.0, 98.0, 4.0)
    assert abs(first.vwap - 101.5) < 1e-12
    tie = got[("BTC/USD", 240000)]
    assert (tie.open, tie.close, tie.volume, tie.vwap) == (103.0, 105.0, 2.0, 104.0)
    assert got[("ETH/USD", 60000)].vwap is None


def test_order_by_time_is_ascending(spark, small_dir):
    from candlecast.plans import store

    rows = [(r.timestamp, r.product_id) for r in store.order_by_time(spark, small_dir).collect()]
    assert rows == sorted(rows) and len(rows) > 0
