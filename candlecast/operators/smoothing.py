"""Recursive indicators (RSI, MACD, ATR, ADX) whose value feeds on its own previous value.

A window frame cannot read its own previous output, so these run in an
Arrow-batched ``applyInPandas`` pass over the blocks of a blocked series
(:func:`candlecast.operators.series.fill_gaps_blocked`): one group is one
block plus its halo, never a whole product.  Every smoother is an affine
recurrence ``y[t] = a[t] * y[t-1] + b[t]``, evaluated with a vectorised
prefix scan over composed affine maps (``log2(n)`` NumPy sweeps), never a
Python loop per row.  Seeds (the mean of the first values) are maps with
``a = 0``; a held value is a map with ``a = 1, b = 0``.

Block 0 starts at the series' first row and computes the seeds exactly.
Later blocks restart the smoothers at the start of their halo: every
smoother except ADX forgets its state geometrically (``a <= 1 - 1/n``), so
after a halo of ``K`` rows the restart error is below ``a**K`` of the value
(``< 1e-20`` for the layout's halo at default periods).  ADX can be *held*
through arbitrarily long flat stretches, so its value is carried exactly:
each block reports its composed map ``ADX_end = P * ADX_start + Q`` and a
scan over the small per-block table gives every block its start value.

"Zero" for the ADX and RSI guards means a magnitude below 1e-8.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZERO = 1e-8
OUTPUTS = {"RSI": ["RSI"], "MACD": ["MACD", "MACD_signal"], "ATR": ["ATR"], "ADX": ["ADX"]}


def affine_scan(a: np.ndarray, b: np.ndarray, y0: float = 0.0) -> np.ndarray:
    """All prefixes of ``y[t] = a[t] y[t-1] + b[t]`` starting from ``y0`` (Hillis-Steele scan)."""
    A = np.array(a, dtype="float64", copy=True)
    C = np.array(b, dtype="float64", copy=True)
    k = 1
    n = len(A)
    while k < n:
        C[k:] = A[k:] * C[:-k] + C[k:]
        A[k:] = A[k:] * A[:-k]
        k <<= 1
    return A * y0 + C


def _seeded(x: np.ndarray, seed_row: int, seed: float, a_rest: float, b_rest: np.ndarray) -> np.ndarray:
    """Recurrence that starts at ``seed_row`` with ``seed``; NaN before it."""
    n = len(x)
    out = np.full(n, np.nan)
    if seed_row >= n or np.isnan(seed):
        return out
    a = np.full(n - seed_row, a_rest)
    b = np.array(b_rest[seed_row:], dtype="float64", copy=True)
    a[0], b[0] = 0.0, seed
    out[seed_row:] = affine_scan(a, b)
    return out


def needed_halo(periods: list[int], tolerance: float = 1e-20) -> int:
    """Halo rows after which a restarted smoother of any of ``periods`` is within ``tolerance``."""
    worst = max(periods)
    decay = -np.log(1.0 - 1.0 / worst) if worst > 1 else 1.0
    return int(np.ceil(-np.log(tolerance) / decay)) + 2


def wilder(x: np.ndarray, n: int, seed_row: int, restart: bool = False) -> np.ndarray:
    """Wilder smoothing: seed = mean of the n values ending at ``seed_row``; ``y = (y (n-1) + x) / n``.

    With ``restart`` the recurrence starts at ``seed_row`` from ``x[seed_row]``.
    """
    if seed_row >= len(x):
        return np.full(len(x), np.nan)
    seed = float(x[seed_row]) if restart else float(np.mean(x[seed_row - n + 1:seed_row + 1]))
    return _seeded(x, seed_row, seed, (n - 1) / n, x / n)


def ema(x: np.ndarray, n: int, seed_row: int, seed_len: int | None = None, restart: bool = False) -> np.ndarray:
    """EMA with ``k = 2 / (n + 1)``: seed = mean of ``seed_len`` values ending at ``seed_row``."""
    if seed_row >= len(x):
        return np.full(len(x), np.nan)
    m = seed_len or n
    seed = float(x[seed_row]) if restart else float(np.mean(x[seed_row - m + 1:seed_row + 1]))
    k = 2.0 / (n + 1)
    return _seeded(x, seed_row, seed, 1.0 - k, x * k)


def _prev(x: np.ndarray) -> np.ndarray:
    out = np.empty_like(x)
    if len(x):
        out[0] = np.nan
        out[1:] = x[:-1]
    return out


def true_range(h: np.ndarray, l: np.ndarray, c: np.ndarray) -> np.ndarray:
    c1 = _prev(c)
    tr = np.maximum(h - l, np.maximum(np.abs(h - c1), np.abs(l - c1)))
    if len(tr):
        tr[0] = np.nan
    return tr


def rsi(c: np.ndarray, n: int = 14, restart: bool = False) -> np.ndarray:
    diff = c - _prev(c)
    gain = np.where(diff > 0, diff, 0.0)
    loss = np.where(diff < 0, -diff, 0.0)
    if len(c):
        gain[0] = loss[0] = np.nan
    start = 1 if restart else n
    g = wilder(gain, n, start, restart)
    l_ = wilder(loss, n, start, restart)
    total = g + l_
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(np.abs(total) < ZERO, 0.0, 100.0 * g / total)
    out[np.isnan(total)] = np.nan
    return out


def atr(h: np.ndarray, l: np.ndarray, c: np.ndarray, n: int = 14, restart: bool = False) -> np.ndarray:
    tr = true_range(h, l, c)
    if n == 1:
        return tr
    return wilder(tr, n, 1 if restart else n, restart)


def macd(c: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9,
         restart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    if slow < fast:
        fast, slow = slow, fast
    start = 0 if restart else slow - 1
    fast_ema = ema(c, fast, start, fast, restart)
    slow_ema = ema(c, slow, start, slow, restart)
    line = fast_ema - slow_ema
    sig = np.full(len(c), np.nan)
    if restart:
        sig = ema(line, signal, 0, restart=True)
        return line, sig
    first = start + signal - 1
    if first < len(c):
        sig[start:] = ema(line[start:], signal, signal - 1)
    line = line.copy()
    line[:first] = np.nan
    sig[:first] = np.nan
    return line, sig


def directional_index(h: np.ndarray, l: np.ndarray, c: np.ndarray, n: int = 14,
                      restart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """DX per row and whether it was defined (non-zero true-range and DI sums)."""
    up = h - _prev(h)
    dn = _prev(l) - l
    plus_dm = np.where((up > dn) & (up > 0), up, 0.0)
    minus_dm = np.where((dn > up) & (dn > 0), dn, 0.0)
    tr = true_range(h, l, c)

    def smoothed(x: np.ndarray) -> np.ndarray:
        if restart:
            return _seeded(x, 1, float(x[1]) if len(x) > 1 else np.nan, 1.0 - 1.0 / n, x)
        seed = float(np.sum(x[1:n])) if len(x) >= n else np.nan
        return _seeded(x, n - 1, seed, 1.0 - 1.0 / n, x)

    s_tr, s_plus, s_minus = smoothed(tr), smoothed(plus_dm), smoothed(minus_dm)
    with np.errstate(invalid="ignore", divide="ignore"):
        di_plus = 100.0 * s_plus / s_tr
        di_minus = 100.0 * s_minus / s_tr
        di_sum = di_plus + di_minus
        dx = 100.0 * np.abs(di_plus - di_minus) / di_sum
    valid = (np.abs(s_tr) >= ZERO) & (np.abs(di_sum) >= ZERO)
    dx = np.where(valid, dx, 0.0)
    dx[np.isnan(s_tr)] = np.nan
    return dx, valid


def adx_block_maps(dx: np.ndarray, valid: np.ndarray, row_index: np.ndarray, own: np.ndarray,
                   n: int = 14) -> tuple[np.ndarray, np.ndarray]:
    """Per own row, ``(P, Q)`` with ``ADX = P * ADX_at_block_start + Q``.

    ``P`` and ``Q`` compose the row maps from the block's first own row:
    ``a = (n-1)/n, b = DX/n`` where DX is defined, ``a = 1, b = 0`` (held)
    where it is not, and the seed map ``a = 0, b = mean(DX[n..2n-1])`` on
    row ``2n-1``.  Halo rows get NaN.
    """
    size = len(dx)
    P = np.full(size, np.nan)
    Q = np.full(size, np.nan)
    idx = np.flatnonzero(own)
    if len(idx) == 0:
        return P, Q
    first = idx[0]
    a = np.where(valid, (n - 1) / n, 1.0)[first:]
    b = np.where(valid, dx / n, 0.0)[first:]
    ri = row_index[first:]
    seed_row = 2 * n - 1
    before = ri < seed_row
    a = np.where(before, 1.0, a)
    b = np.where(before, 0.0, b)
    at_seed = np.flatnonzero(ri == seed_row)
    if len(at_seed):
        local = at_seed[0] + first
        window = dx[local - n + 1:local + 1]
        a[at_seed[0]] = 0.0
        b[at_seed[0]] = float(np.mean(window)) if len(window) == n else np.nan
    P[first:] = affine_scan(a, np.zeros_like(a), 1.0)
    Q[first:] = affine_scan(a, b, 0.0)
    return P, Q


def _compute(pdf: pd.DataFrame, which: tuple[str, ...], params: dict) -> pd.DataFrame:
    pdf = pdf.sort_values("timestamp", kind="mergesort").reset_index(drop=True)
    h = pdf["high"].to_numpy(dtype="float64", na_value=np.nan)
    l = pdf["low"].to_numpy(dtype="float64", na_value=np.nan)
    c = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
    ri = pdf["row_index"].to_numpy(dtype="int64")
    restart = len(ri) > 0 and ri[0] != 0
    if "RSI" in which:
        pdf["RSI"] = rsi(c, params.get("rsi", 14), restart)
    if "MACD" in which:
        pdf["MACD"], pdf["MACD_signal"] = macd(c, *params.get("macd", (12, 26, 9)), restart=restart)
    if "ATR" in which:
        pdf["ATR"] = atr(h, l, c, params.get("atr", 14), restart)
    if "ADX" in which:
        n = params.get("adx", 14)
        dx, valid = directional_index(h, l, c, n, restart)
        own = ~pdf["is_halo"].to_numpy(dtype=bool)
        pdf["__adx_p"], pdf["__adx_q"] = adx_block_maps(dx, valid, ri, own, n)
    for col in [c_ for w in which for c_ in OUTPUTS[w]]:
        if col in pdf.columns:
            pdf[col] = pdf[col].astype("float64")
    return pdf


def _carry_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """ADX at the start of each block from the blocks' composed maps (one row per block)."""
    pdf = pdf.sort_values("block", kind="mergesort").reset_index(drop=True)
    ends = affine_scan(pdf["__p"].to_numpy(dtype="float64"), pdf["__q"].to_numpy(dtype="float64"), 0.0)
    starts = np.empty_like(ends)
    if len(ends):
        starts[0] = 0.0
        starts[1:] = ends[:-1]
    pdf["__adx_in"] = starts
    return pdf.drop(columns=["__p", "__q"])


def add_recursive_indicators(blocked: DataFrame, which: tuple[str, ...] = ("RSI", "MACD", "ATR", "ADX"),
                             keys: list[str] | None = None, params: dict | None = None) -> DataFrame:
    """Append the recursive indicators in ``which`` to every row of a blocked series.

    The input must carry ``timestamp, row_index, is_halo, high, low, close``
    and the block key; all its columns are passed through.  The layout's
    halo must be at least :func:`needed_halo` of the periods.
    """
    keys = keys or ["product_id", "block"]
    params = params or {}
    spark = blocked.sparkSession
    new_cols = [c for w in which for c in OUTPUTS[w] if c != "ADX"]
    if "ADX" in which:
        new_cols += ["__adx_p", "__adx_q"]
    fields = [f for f in blocked.schema.fields if f.name not in new_cols and f.name != "ADX"]
    schema_ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] +
                           [f"`{c}` double" for c in new_cols])
    columns = [f.name for f in fields] + new_cols

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute(pdf, which, params)[columns]

    out = blocked.groupBy(*keys).applyInPandas(run, schema=schema_ddl)
    if "ADX" not in which:
        return out
    from pyspark import StorageLevel

    from candlecast.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    # The block maps are read twice (summary and final join).  Persisting before the
    # checkpoint makes the Python pass run once; the checkpoint then writes from the
    # cache to the shared folder and cuts the lineage, and the cache is released.
    cached = out.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    series = keys[:-1]
    summary = (out.filter(~F.col("is_halo")).groupBy(*keys)
               .agg(F.max_by("__adx_p", "row_index").alias("__p"), F.max_by("__adx_q", "row_index").alias("__q")))
    schema = ", ".join([f"`{k}` {summary.schema[k].dataType.simpleString()}" for k in keys] + ["`__adx_in` double"])
    starts = summary.groupBy(*series).applyInPandas(_carry_starts, schema=schema)
    n = params.get("adx", 14)
    adx = F.when(F.col("row_index") >= 2 * n - 1, F.col("__adx_p") * F.col("__adx_in") + F.col("__adx_q"))
    return out.join(starts, keys, "left").withColumn("ADX", adx).drop("__adx_p", "__adx_q", "__adx_in")
