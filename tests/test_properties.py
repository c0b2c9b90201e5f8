"""Properties on made-up trades and candles: candle bounds, conserved volume, partition independence, idempotent filling."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlecast.operators.candles import candles_from_trades
from candlecast.operators.series import fill_gaps

BASE = 1_704_067_200_000  # 2024-01-01 00:00 UTC
TRADE_SCHEMA = "product_id STRING, price DOUBLE, volume DOUBLE, timestamp_ms BIGINT, seq BIGINT"
CANDLE_SCHEMA = ("product_id STRING, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                 "volume DOUBLE, vwap DOUBLE")

# Made-up trades: two products, prices and volumes on a coarse grid so that ties happen.
trades_st = st.lists(
    st.tuples(st.sampled_from(["A/USD", "b/eur "]), st.integers(1, 50), st.integers(0, 20),
              st.integers(0, 10 * 60_000), st.booleans()),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trades_st)
def test_candle_bounds_volume_and_partitioning(spark, rows):
    data = [(p, price / 4.0, vol / 2.0, BASE + ms, i) for i, (p, price, vol, ms, _) in enumerate(rows)]
    trades = spark.createDataFrame(data, TRADE_SCHEMA)
    one = candles_from_trades(trades.repartition(1), 60)
    many = candles_from_trades(trades.repartition(7, "seq"), 60)
    got = sorted(one.collect())
    assert got == sorted(many.collect())
    for c in got:
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high
    total = sum(d[2] for d in data)
    assert abs(sum(c.volume for c in got) - total) < 1e-9
    first = {}
    for d in sorted(data, key=lambda d: (d[3], d[4])):
        first.setdefault((d[0], d[3] - d[3] % 60_000 + 60_000), d[1])
    assert {(c.product_id, c.timestamp): c.open for c in got} == first


candles_st = st.lists(
    st.tuples(st.sampled_from(["P", "Q"]), st.integers(0, 40), st.one_of(st.none(), st.integers(1, 9))),
    min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(candles_st)
def test_filling_twice_equals_filling_once(spark, rows):
    # Made-up sparse candles on the minute grid; a None close stands for a missing value.
    data = [(p, BASE + m * 60_000, None if c is None else float(c), float(c or 1), 0.5, None if c is None else float(c),
             1.0, None) for p, m, c in rows]
    candles = spark.createDataFrame(data, CANDLE_SCHEMA)
    cols = ["product_id", "timestamp", "open", "high", "low", "close", "volume", "vwap"]
    once = fill_gaps(candles, block_rows=8).select(*cols)
    twice = fill_gaps(once, block_rows=5).select(*cols)
    a, b = sorted(once.collect()), sorted(twice.collect())
    assert a == b
    spans = candles.groupBy("product_id").agg(((F.max("timestamp") - F.min("timestamp")) / 60_000 + 1).alias("n"))
    assert once.count() == sum(int(r.n) for r in spans.collect())
