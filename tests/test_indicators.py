"""Indicators on a blocked series equal their row-by-row definitions, across block edges."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from candlecast.operators.features import FEATURE_ORDER, with_features
from reference_indicators import fill as ref_fill

BASE = 1_704_067_200_000  # 2024-01-01 00:00 UTC


def _made_up_candles():
    """Sparse candles of three invented products: gaps, flat runs, a zero close, null values."""
    rnd = random.Random(7)
    rows = []
    for pid, n, price in (("AAA/USD", 2600, 100.0), ("BBB/EUR", 1800, 0.0123), ("CCC/GBP", 40, 5.0)):
        ts = BASE
        for i in range(n):
            ts += 60_000 * (1 if rnd.random() < 0.7 else rnd.randint(2, 90))
            if pid == "CCC/GBP":
                o = h = l = c = price
                vol = 0.0
            else:
                price = max(price * (1 + rnd.gauss(0, 0.004)), 1e-6)
                o = price * (1 + rnd.gauss(0, 0.001))
                c = price
                h = max(o, c) * (1 + abs(rnd.gauss(0, 0.001)))
                l = min(o, c) * (1 - abs(rnd.gauss(0, 0.001)))
                vol = abs(rnd.gauss(1, 1))
            if pid == "AAA/USD" and i == 500:
                c = 0.0
            row = dict(product_id=pid, timestamp=ts, open=o, high=h, low=l, close=c, volume=vol, vwap=c)
            if pid == "AAA/USD" and i == 900:
                row["open"] = None
                row["vwap"] = None
            rows.append(row)
    return rows


def _close(a, b, rel=1e-7, abs_=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


@pytest.fixture(scope="module")
def computed(spark):
    rows = _made_up_candles()
    schema = ("product_id string, timestamp long, open double, high double, low double, close double, "
              "volume double, vwap double")
    df = spark.createDataFrame([tuple(r[k] for k in schema_cols(schema)) for r in rows], schema)
    got = with_features(df, block_rows=700).toPandas()
    return rows, got


def schema_cols(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def test_filled_rows_match(computed):
    rows, got = computed
    for pid in ("AAA/USD", "BBB/EUR", "CCC/GBP"):
        sparse = [r for r in rows if r["product_id"] == pid]
        want = ref_fill(sparse)
        mine = got[got.product_id == pid].sort_values("timestamp")
        assert len(mine) == len(want)
        assert mine.timestamp.tolist() == [w["timestamp"] for w in want]
        for col in ("open", "high", "low", "close", "volume", "vwap", "is_filled"):
            assert all(_close(float(a), float(b)) if col != "is_filled" else a == b
                       for a, b in zip(mine[col].tolist(), [w[col] for w in want])), col


def test_flat_zero_volume_series_is_complete_from_row_33(computed):
    rows, got = computed
    flat = got[got.product_id == "CCC/GBP"].sort_values("timestamp")
    complete = flat.dropna(subset=FEATURE_ORDER)
    assert complete.row_index.min() == 33
    for col in ("RSI", "MOM", "MACD", "MACD_signal", "ADX", "ROC", "STOCH_slowk", "STOCH_slowd", "ULTOSC",
                "STDDEV", "ATR", "MFI", "FI"):
        assert (complete[col].abs() < 1e-9).all(), col


def test_stochastic_weighted_and_triangular_smoothers(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from candlecast.operators import indicators as ind

    rng = np.random.default_rng(5)
    close = 100 + np.cumsum(rng.normal(size=60))
    high, low = close + rng.uniform(0, 1, 60), close - rng.uniform(0, 1, 60)
    # Made-up one-product series laid out as a single block.
    rows = [("P/USD", 0, i * 60_000, i, False, float(high[i]), float(low[i]), float(close[i])) for i in range(60)]
    df = spark.createDataFrame(rows, "product_id STRING, block INT, timestamp BIGINT, row_index INT, "
                                     "is_halo BOOLEAN, high DOUBLE, low DOUBLE, close DOUBLE")
    fastk, slowk, slowd = 5, 4, 3
    k = np.full(60, np.nan)
    for t in range(fastk - 1, 60):
        lo, hi = low[t - fastk + 1:t + 1].min(), high[t - fastk + 1:t + 1].max()
        k[t] = 0.0 if hi == lo else 100 * (close[t] - lo) / (hi - lo)

    def sma(x, n):
        out = np.full(len(x), np.nan)
        for t in range(n - 1, len(x)):
            out[t] = x[t - n + 1:t + 1].mean()
        return out

    def wma(x, n):
        w = np.arange(1, n + 1, dtype=float)
        out = np.full(len(x), np.nan)
        for t in range(n - 1, len(x)):
            out[t] = (x[t - n + 1:t + 1] * w).sum() / w.sum()
        return out

    def trima(x, n):
        a, b = ind.trima_periods(n)
        return sma(sma(x, a), b)

    first = fastk + slowk + slowd - 3
    for matype, fn in ((2, wma), (5, trima)):
        want_k = fn(k, slowk)
        want_d = fn(want_k, slowd)
        got = (ind.add_stochastic(df, fastk, slowk, slowd, slowk_matype=matype, slowd_matype=matype)
               .orderBy("row_index").select("STOCH_slowk", "STOCH_slowd").collect())
        for t, r in enumerate(got):
            if t < first:
                assert r[0] is None and r[1] is None
            else:
                assert abs(r[0] - want_k[t]) < 1e-9 and abs(r[1] - want_d[t]) < 1e-9
    import pytest
    with pytest.raises(NotImplementedError):
        ind.add_stochastic(df, slowk_matype=7)
