"""Technical indicators with a bounded look-back, as window expressions on a filled series.

Input is a blocked gap-filled series (see
:func:`candlecast.operators.series.fill_gaps_blocked`) with ``row_index`` (0
at each product's first row), ``block`` and ``is_halo``.  Every indicator
here is a built-in window aggregate over ``partitionBy(product_id, block)
.orderBy(timestamp)`` frames: all of them share the layout's exchange, each
window group is one block plus its halo (bounded, never a whole product),
and the halo supplies the look-back of the block's first rows.  Rows before
an indicator's first defined row are NULL.

"Zero" in an edge rule means exactly zero unless the rule names a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlecast.operators import averages

FEATURE_ORDER = ["RSI", "MOM", "MACD", "MACD_signal", "ADX", "ROC", "STOCH_slowk", "STOCH_slowd",
                 "ULTOSC", "STDDEV", "ATR", "MFI", "OBV", "FI", "last_observed_target",
                 "day_of_week", "hour_of_day", "minute_of_hour"]


# Window partitions of a blocked series: one series block plus its halo rows.
SERIES_KEYS = ["product_id", "block"]


def _w(keys: list[str] | None = None):
    return Window.partitionBy(*(keys or SERIES_KEYS)).orderBy("timestamp")


def _last(n: int, keys=None):
    return _w(keys).rowsBetween(-(n - 1), 0)


def _from_row(first_row: int, value: Column) -> Column:
    return F.when(F.col("row_index") >= first_row, value)


def momentum(n: int = 10, keys=None) -> Column:
    """MOM: ``c[t] - c[t-n]`` from row n."""
    return F.col("close") - F.lag("close", n).over(_w(keys))


def rate_of_change(n: int = 10, keys=None) -> Column:
    """ROC: ``100 * (c[t] / c[t-n] - 1)`` from row n; 0 when ``c[t-n]`` is 0."""
    prev = F.lag("close", n).over(_w(keys))
    return F.when(prev == 0, F.lit(0.0)).otherwise((F.col("close") / prev - 1.0) * 100.0)


def force_index(keys=None) -> Column:
    """FI: ``v[t] * (c[t] - c[t-1])`` from row 1."""
    return F.col("volume") * (F.col("close") - F.lag("close", 1).over(_w(keys)))


def signed_volume(keys=None) -> Column:
    """``v[0]`` on the first row, then +v on a higher close, -v on a lower one, else 0."""
    prev = F.lag("close", 1).over(_w(keys))
    return (F.when(F.col("row_index") == 0, F.col("volume"))
            .when(F.col("close") > prev, F.col("volume"))
            .when(F.col("close") < prev, -F.col("volume"))
            .otherwise(F.lit(0.0)))


def add_on_balance_volume(df: DataFrame, keys=None) -> DataFrame:
    """OBV: running total of signed volume from the series' first row.

    Within a block it is a running window sum over the block's own rows;
    the total of all earlier blocks comes from a small per-block table
    (one row per block) whose running sum is joined back on the block key.
    """
    keys = keys or SERIES_KEYS
    series = keys[:-1]
    df = df.withColumn("__sv", signed_volume(keys))
    own = F.when(~F.col("is_halo"), F.col("__sv")).otherwise(F.lit(0.0))
    local = F.sum(own).over(_w(keys).rowsBetween(Window.unboundedPreceding, 0))
    totals = df.filter(~F.col("is_halo")).groupBy(*keys).agg(F.sum("__sv").alias("__tot"))
    earlier = Window.partitionBy(*series).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("__tot").over(earlier), F.lit(0.0)).alias("__before"))
    out = df.withColumn("__local", local).join(totals, keys, "left")
    return out.withColumn("OBV", F.col("__before") + F.col("__local")).drop("__sv", "__local", "__before")


def rolling_stddev(n: int = 5, nbdev: float = 1.0, keys=None) -> Column:
    """STDDEV: ``nbdev * sqrt(var_pop(last n closes))`` from row n-1; 0 when the variance < 1e-8."""
    var = F.var_pop("close").over(_last(n, keys))
    return _from_row(n - 1, F.when(var < 1e-8, F.lit(0.0)).otherwise(F.sqrt(var) * nbdev))


def last_observed_target(h: int = 5, keys=None) -> Column:
    """Trailing return ``c[t] / c[t-h] - 1`` from row h; NULL when ``c[t-h]`` is 0."""
    return F.try_subtract(F.try_divide(F.col("close"), F.lag("close", h).over(_w(keys))), F.lit(1.0))


# Moving-average types of the STOCH smoothers that are window frames: 0 simple, 2 weighted
# (weights 1..n, newest heaviest), 5 triangular (a simple average of a simple average).
WINDOW_MA_TYPES = {0: "SMA", 2: "WMA", 5: "TRIMA"}


def moving_average(col: str, n: int, matype: int = 0, keys=None) -> Column:
    """Moving average of ``col`` over its last ``n`` rows as a window expression (lookback ``n - 1``).

    Types 1 (EMA), 3 (DEMA), 4 (TEMA), 6 (KAMA) and 8 (T3) feed on their own
    previous value and come from :mod:`candlecast.operators.averages`; 7 (MAMA) is not offered.
    """
    if matype == 0:
        return F.avg(col).over(_last(n, keys))
    if matype == 2:
        total = F.lit(0.0)
        for j in range(n):
            total = total + F.lag(col, j).over(_w(keys)) * float(n - j)
        return total / (n * (n + 1) / 2.0)
    if matype == 5:
        raise ValueError("a triangular average is two window stages; use it through add_stochastic")
    raise NotImplementedError(f"matype {matype} is a recursive average; window types are {sorted(WINDOW_MA_TYPES)}")


def trima_periods(n: int) -> tuple[int, int]:
    """The two simple-average lengths of a triangular average of ``n`` rows (they sum to ``n + 1``)."""
    return ((n + 1) // 2, (n + 1) // 2) if n % 2 else (n // 2, n // 2 + 1)


def _smooth(df: DataFrame, src: str, out: str, n: int, matype: int, first_row: int, keys=None) -> DataFrame:
    """``out`` = moving average of ``src`` (NULL before ``first_row``), as window stages or a pass over each block."""
    if matype in averages.RECURSIVE_TYPES:
        return averages.add_averages(df, src, n, {matype: out}, keys)
    if matype == 5:
        first, second = trima_periods(n)
        df = df.withColumn(f"{out}__inner", F.avg(src).over(_last(first, keys)))
        value = F.avg(f"{out}__inner").over(_last(second, keys))
        return df.withColumn(out, _from_row(first_row, value)).drop(f"{out}__inner")
    return df.withColumn(out, _from_row(first_row, moving_average(src, n, matype, keys)))


def _first_average(n: int, matype: int) -> int:
    return averages.first_row(n, matype) if matype in averages.RECURSIVE_TYPES else n - 1


def add_stochastic(df: DataFrame, fastk: int = 5, slowk: int = 3, slowd: int = 3, keys=None,
                   slowk_matype: int = 0, slowd_matype: int = 0) -> DataFrame:
    """STOCH_slowk and STOCH_slowd, both from the row where slow %D starts (fastk+slowk+slowd-3 for the window types).

    ``K = 100 (c - min low) / (max high - min low)`` over ``fastk`` rows, 0 on
    a zero range; slow %K smooths K and slow %D smooths slow %K with the
    given moving-average types (0 simple, 2 weighted, 5 triangular, or one of
    :data:`candlecast.operators.averages.RECURSIVE_TYPES`).
    """
    lo = F.min("low").over(_last(fastk, keys))
    hi = F.max("high").over(_last(fastk, keys))
    k = F.when(hi - lo == 0, F.lit(0.0)).otherwise((F.col("close") - lo) / (hi - lo) * 100.0)
    first_k = fastk - 1 + _first_average(slowk, slowk_matype)
    first = first_k + _first_average(slowd, slowd_matype)
    out = df.withColumn("__k", _from_row(fastk - 1, k))
    out = _smooth(out, "__k", "__slowk", slowk, slowk_matype, first_k, keys)
    out = _smooth(out, "__slowk", "__slowd", slowd, slowd_matype, first, keys)
    return (out.withColumn("STOCH_slowk", _from_row(first, F.col("__slowk")))
            .withColumn("STOCH_slowd", _from_row(first, F.col("__slowd")))
            .drop("__k", "__slowk", "__slowd"))


def true_range(keys=None) -> Column:
    """``max(h - l, |h - c[t-1]|, |l - c[t-1]|)`` from row 1 (NULL on row 0)."""
    prev = F.lag("close", 1).over(_w(keys))
    return F.when(prev.isNotNull(), F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                                               F.abs(F.col("low") - prev)))


def add_ultimate_oscillator(df: DataFrame, p1: int = 7, p2: int = 14, p3: int = 28, keys=None) -> DataFrame:
    """ULTOSC: ``100 (4 A_short + 2 A_mid + A_long) / 7`` from the longest period's row.

    ``A_p = sum(BP) / sum(TR)`` over p rows, with ``BP = c - min(l, c[t-1])``;
    a term whose true-range sum is 0 adds 0.  Periods are sorted first.
    """
    short, mid, long_ = sorted([p1, p2, p3])
    prev = F.lag("close", 1).over(_w(keys))
    out = df.withColumn("__tr", true_range(keys)).withColumn(
        "__bp", F.when(prev.isNotNull(), F.col("close") - F.least(F.col("low"), prev)))
    # Period sums as differences of running sums: a running frame costs O(1) per row where a
    # sliding frame re-adds every row of the frame.  A window of zero true ranges gives exactly
    # 0 (adding 0.0 leaves a running sum unchanged), so the zero test below stays exact.
    running = _w(keys).rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("__cbp", F.sum(F.coalesce("__bp", F.lit(0.0))).over(running)) \
             .withColumn("__ctr", F.sum(F.coalesce("__tr", F.lit(0.0))).over(running))

    def avg_ratio(p: int) -> Column:
        bp = F.col("__cbp") - F.lag("__cbp", p).over(_w(keys))
        tr = F.col("__ctr") - F.lag("__ctr", p).over(_w(keys))
        return F.when(tr == 0, F.lit(0.0)).otherwise(bp / tr)

    value = (avg_ratio(short) * 4.0 + avg_ratio(mid) * 2.0 + avg_ratio(long_)) * 100.0 / 7.0
    return out.withColumn("ULTOSC", _from_row(long_, value)).drop("__tr", "__bp", "__cbp", "__ctr")


def add_money_flow_index(df: DataFrame, n: int = 14, keys=None) -> DataFrame:
    """MFI: ``100 pos / (pos + neg)`` of money flow over n rows from row n; 0 when ``pos + neg < 1``."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    out = df.withColumn("__tp", tp)
    prev = F.lag("__tp", 1).over(_w(keys))
    flow = F.col("__tp") * F.col("volume")
    out = out.withColumn("__pos", F.when(F.col("__tp") > prev, flow).otherwise(F.lit(0.0))) \
             .withColumn("__neg", F.when(F.col("__tp") < prev, flow).otherwise(F.lit(0.0)))
    pos = F.sum("__pos").over(_last(n, keys))
    neg = F.sum("__neg").over(_last(n, keys))
    value = F.when(pos + neg < 1.0, F.lit(0.0)).otherwise(pos / (pos + neg) * 100.0)
    return out.withColumn("MFI", _from_row(n, value)).drop("__tp", "__pos", "__neg")
