"""Plain-Python, row-by-row definitions of gap filling and the 18 features.

Deliberately naive (one loop per indicator, no vectorisation), to check the
Spark jobs against the written definitions.
"""

from __future__ import annotations

import math

STEP = 60_000


def fill(candles: list[dict]) -> list[dict]:
    """Fill one product's sparse candles (sorted by timestamp) to every minute."""
    by_ts = {c["timestamp"]: c for c in candles}
    first, last = candles[0]["timestamp"], candles[-1]["timestamp"]
    out, prev_close = [], None
    for ts in range(first, last + STEP, STEP):
        c = by_ts.get(ts)
        if c is not None and c["close"] is not None:
            prev_close = c["close"]
        close = prev_close
        if c is None:
            row = dict(timestamp=ts, open=close, high=close, low=close, close=close, volume=0.0, vwap=close,
                       is_filled=True)
        else:
            row = dict(timestamp=ts, close=close, is_filled=False,
                       volume=c["volume"] if c["volume"] is not None else 0.0,
                       **{k: (c[k] if c[k] is not None else close) for k in ("open", "high", "low", "vwap")})
        out.append(row)
    return out


def _tr(rows, t):
    h, l, c1 = rows[t]["high"], rows[t]["low"], rows[t - 1]["close"]
    return max(h - l, abs(h - c1), abs(l - c1))
