"""All model features of a filled series in one pass.

Only the candles are shuffled.  Each task expands a block of the series (with the rows before it that the indicators
look back on), computes every feature over it with numpy, and returns the finished rows.  Two indicators depend on the
whole past: OBV is a running total, and ADX can be held through any number of flat rows.  A first pass
over the same candles gives what each block adds to them, one row per block, from which every block gets its start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlecast.functions.timecols import calendar_columns
from candlecast.operators import smoothing
from candlecast.operators.series import series_pieces

BLOCK_ROWS = 32_768
PRICES = ["open", "high", "low", "close", "volume", "vwap"]
INDICATORS = ["RSI", "MOM", "MACD", "MACD_signal", "ADX", "ROC", "STOCH_slowk", "STOCH_slowd", "ULTOSC", "STDDEV", "ATR",
              "MFI", "OBV", "FI"]


def shifted(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` rows before each row (after it if negative); NaN outside the block."""
    out = np.full(len(x), np.nan)
    if n >= 0:
        out[n:] = x[:len(x) - n]
    else:
        out[:n] = x[-n:]
    return out


def rolling(x: np.ndarray, n: int, combine: np.ufunc = np.add) -> np.ndarray:
    """``combine`` over each row and the ``n - 1`` rows before it."""
    out = x
    for k in range(1, n):
        out = combine(out, shifted(x, k))
    return out


def ratio(a: np.ndarray, b: np.ndarray, at_zero: float) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(b == 0, at_zero, a / b)


def expanded(pieces: pa.Table) -> dict[str, np.ndarray]:
    """The rows of a block and its halo in time order: a row without a candle has its predecessor's close and no volume."""
    p = {name: pieces[name].to_numpy() for name in ("__lo", "__hi", "__r0", "__close", *PRICES[:3], *PRICES[4:])}
    order = np.argsort(p["__lo"])
    at = np.repeat(order, (p["__hi"] - p["__lo"] + 1)[order])
    row = np.arange(p["__lo"].min(), p["__lo"].min() + len(at))
    filled, close = row != p["__r0"][at], p["__close"][at].astype(float)
    out = {"row_index": row, "is_filled": filled, "close": close}
    for name in ("open", "high", "low", "vwap", "volume"):
        value, other = p[name][at].astype(float), 0.0 if name == "volume" else close
        out[name] = np.where(filled | np.isnan(value), other, value)
    return out


def signed_volume(s: dict[str, np.ndarray]) -> np.ndarray:
    change = np.sign(s["close"] - shifted(s["close"], 1))
    return np.where(s["row_index"] == 0, s["volume"], np.nan_to_num(change) * s["volume"])


def indicators(s: dict[str, np.ndarray], p: dict) -> dict[str, np.ndarray]:
    """Every indicator but OBV and ADX for the rows of :func:`expanded`; NaN before an indicator's first defined row."""
    h, l, c, v = s["high"], s["low"], s["close"], s["volume"]
    before, restart = shifted(c, 1), s["row_index"][0] != 0
    out = {"RSI": smoothing.rsi(c, p["rsi"], restart), "ATR": smoothing.atr(h, l, c, p["atr"], restart),
           "MOM": c - shifted(c, p["mom"]), "FI": v * (c - before)}
    out["MACD"], out["MACD_signal"] = smoothing.macd(c, *p["macd"], restart=restart)
    earlier = shifted(c, p["roc"])
    out["ROC"] = ratio(c - earlier, earlier, 0.0) * 100
    n, deviations = p["stddev"]
    mean = rolling(c, n) / n
    variance = sum((shifted(c, k) - mean) ** 2 for k in range(n)) / n
    out["STDDEV"] = np.where(variance < 1e-8, 0.0, np.sqrt(variance) * deviations)
    fastk, slowk, slowd = p["stoch"]
    low = rolling(l, fastk, np.minimum)
    k = rolling(ratio(c - low, rolling(h, fastk, np.maximum) - low, 0.0) * 100, slowk) / slowk
    out["STOCH_slowd"] = rolling(k, slowd) / slowd
    out["STOCH_slowk"] = np.where(np.isnan(out["STOCH_slowd"]), np.nan, k)
    spread, pressure = smoothing.true_range(h, l, c), c - np.minimum(l, before)
    out["ULTOSC"] = sum(weight * ratio(rolling(pressure, n), rolling(spread, n), 0.0)
                        for weight, n in zip((4, 2, 1), sorted(p["ultosc"]))) * 100 / 7
    typical = (h + l + c) / 3
    change, flow = typical - shifted(typical, 1), typical * v
    up, down = (rolling(np.where(np.isnan(change), np.nan, np.where(side, flow, 0.0)), p["mfi"]) for side in (change > 0, change < 0))
    with np.errstate(divide="ignore", invalid="ignore"):
        out["MFI"] = np.where(up + down < 1, 0.0, up / (up + down) * 100)
    return out


def average_direction(s: dict[str, np.ndarray], own: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per own row, factor and summand that turn the ADX before the block into the row's."""
    strength, defined = smoothing.directional_index(s["high"], s["low"], s["close"], n, s["row_index"][0] != 0)
    return smoothing.adx_block_maps(strength, defined, s["row_index"], own, n)


def feature_series(candles: DataFrame, periods: dict, horizons: list[int], halo_rows: int, step_ms: int = 60_000,
                   keys: list[str] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per grid step from each series' first to last candle, with all indicators and calendar features.

    ``trailing_<h>`` and ``forward_<h>`` are the relative changes of the close over the last and the next ``h`` rows, null
    where they would start from 0.  Other columns: ``keys``, the candle's values, ``timestamp, is_filled,
    row_index, series_rows`` and ``block``.  A value is null where a row it needs is missing.
    """
    keys = keys or ["product_id"]
    group, ahead = [*keys, "block"], max(horizons)
    block_rows = max(block_rows, halo_rows, ahead)
    pieces = series_pieces(candles, step_ms, True, keys, block_rows, halo_rows, ahead)
    n = periods["adx"]

    def own_rows(table: pa.Table, s: dict[str, np.ndarray]) -> np.ndarray:
        return s["row_index"] // block_rows == table["block"][0].as_py()

    def added(table: pa.Table) -> pa.Table:
        s = expanded(table)
        own = own_rows(table, s)
        factor, summand = average_direction(s, own, n)
        last = np.flatnonzero(own)[-1:]  # none in what follows the last block
        return pa.table({**{k: table[k][:len(last)] for k in group}, "volume": np.full(len(last), signed_volume(s)[own].sum()),
                         "factor": factor[last], "summand": summand[last]})

    def started(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ends = smoothing.affine_scan(table["factor"].to_numpy(), table["summand"].to_numpy())
        volumes = table["volume"].to_numpy().cumsum()
        return pa.table({**{k: table[k] for k in group}, "__obv": np.append(0, volumes[:-1]), "__adx": np.append(0, ends[:-1])})

    changes = [f"{side}_{h}" for h in horizons for side in ("trailing", "forward")]
    numbers = [*PRICES, *INDICATORS, *changes]

    def finished(table: pa.Table) -> pa.Table:
        s = expanded(table)
        own = own_rows(table, s)
        factor, summand = average_direction(s, own, n)
        first, rows = int(np.flatnonzero(own)[0]), int(own.sum())
        values = {**s, **indicators(s, periods)}
        values["OBV"] = table["__obv"][0].as_py() + np.where(own, signed_volume(s), 0).cumsum()
        values["ADX"] = np.where(s["row_index"] < 2 * n - 1, np.nan, factor * table["__adx"][0].as_py() + summand)
        for h in horizons:
            earlier = shifted(s["close"], h)
            values[f"trailing_{h}"] = ratio(s["close"], earlier, np.nan) - 1
            values[f"forward_{h}"] = ratio(shifted(s["close"], -h), s["close"], np.nan) - 1
        start, last = table["__first"][0].as_py(), table["__last"][0].as_py()
        out = {k: pa.repeat(table[k][0], rows) for k in keys}
        out["timestamp"] = start + values["row_index"][own] * step_ms
        out |= {c: pa.array(values[c][first:first + rows], from_pandas=True) for c in numbers}
        out |= {c: values[c][own] for c in ("is_filled", "row_index")}
        out |= {"block": pa.repeat(table["block"][0], rows), "series_rows": np.full(rows, (last - start) // step_ms + 1)}
        return pa.table(out)

    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name in keys)
    starts = pieces.groupBy(*group).applyInArrow(added, f"{typed}, block long, volume double, factor double, summand double") \
        .groupBy(*keys).applyInArrow(started, f"{typed}, block long, __obv double, __adx double")
    rows = pieces.join(starts, group).groupBy(*group).applyInArrow(finished, ", ".join(
        [typed, "timestamp long", *[f"`{c}` double" for c in numbers], "is_filled boolean", "row_index long", "block long",
         "series_rows long"]))
    return rows.select("*", *[value.alias(name) for name, value in calendar_columns("timestamp").items()])
