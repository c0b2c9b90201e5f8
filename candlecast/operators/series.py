"""Regular time series from sparse candles: gap filling, labels, splits and folds.

After :func:`fill_gaps` every product has one row per grid step between its
first and last candle, so a row offset equals a time offset and the row index
is ``(timestamp - first_timestamp) / step``.  Later operators use that fact:
they never number rows with a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlecast.functions.timecols import DAY_MS, ms_to_timestamp
from candlecast.operators.candles import CANDLE_COLUMNS

# Series are laid out in blocks of grid rows keyed by (series key, block) so
# that no task or window group ever holds a whole product history.  Each block
# also carries ``halo`` rows copied from the end of the previous block, which
# give window frames and restarted smoothers their look-back.  A block plus
# its halo stays under Spark's in-memory window buffer (see block_rows_for).
BLOCK_ROWS = 3200
# The session setting that bounds the rows a window group keeps in memory before spilling.
WINDOW_BUFFER_CONF = "spark.sql.windowExec.buffer.in.memory.threshold"


def block_rows_for(spark, halo_rows: int, ahead_rows: int = 0) -> int:
    """Own rows per block so that a block plus its halo fits the session's in-memory window buffer.

    A block is never shorter than its look-back or look-ahead, because those rows are copied from the
    neighbouring block alone; with very long ones a window group spills instead of losing rows.
    """
    buffer = int(spark.conf.get(WINDOW_BUFFER_CONF, "4096"))
    return max(buffer - halo_rows - ahead_rows, halo_rows, ahead_rows, 64)


HALO_ROWS = 800
SHORT_HALO_ROWS = 64


def _by(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("timestamp")


def _with_successors(candles: DataFrame, keys: list[str], step_ms: int, block_rows: int) -> DataFrame:
    """Sparse candles with the series' first and last time, the next candle's time and the carried close.

    ``__next`` is the following candle's time in the series and ``__close``
    the last non-NULL close up to and including the row.  Both are computed
    inside ``(series, block)`` partitions of the sparse candles; a table of
    one row per non-empty block (its first time and last non-NULL close)
    carries them across block boundaries, so no task ever holds a whole
    series.  The first and last times per series are an aggregate with one
    row per series, joined back (adaptive execution broadcasts it when its
    measured size is under the broadcast threshold, else shuffles).
    """
    bounds = candles.groupBy(*keys).agg(F.min("timestamp").alias("__first"), F.max("timestamp").alias("__last"))
    c = candles.select(*keys, *[x for x in CANDLE_COLUMNS if x not in keys]).join(bounds, keys)
    c = c.withColumn("__cb", ((F.col("timestamp") - F.col("__first")) / step_ms / block_rows).cast("long"))
    w = Window.partitionBy(*keys, "__cb").orderBy("timestamp")
    c = c.select("*", F.lead("timestamp").over(w).alias("__next_in"),
                 F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                 .alias("__close_in"))
    blocks = c.groupBy(*keys, "__cb").agg(
        F.min("timestamp").alias("__bfirst"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("__bclose"))
    bw = Window.partitionBy(*keys).orderBy("__cb")
    blocks = blocks.select(*keys, "__cb", F.lead("__bfirst").over(bw).alias("__next_block"),
                           F.last("__bclose", ignorenulls=True).over(bw.rowsBetween(Window.unboundedPreceding, -1))
                           .alias("__close_before"))
    c = c.join(blocks, [*keys, "__cb"], "left")
    return c.select(*keys, *[x for x in CANDLE_COLUMNS if x not in keys],
                    F.coalesce("__next_in", "__next_block").alias("__next"),
                    F.coalesce("__close_in", "__close_before").alias("__close"), "__first", "__last")


def series_pieces(candles: DataFrame, step_ms: int, include_last: bool, keys: list[str], block_rows: int,
                  halo_rows: int, ahead_rows: int) -> DataFrame:
    """The filled series as runs of rows ``__lo`` to ``__hi`` that follow one candle, on the layout of :func:`fill_gaps_blocked`.

    The candle itself is row ``__r0``; ``__close`` is the last known close.
    """
    B, H = block_rows, halo_rows
    sparse = _with_successors(candles, keys, step_ms, B)
    r0 = ((F.col("timestamp") - F.col("__first")) / step_ms).cast("long")
    seg_end = ((F.coalesce(F.col("__next"), F.col("timestamp") + step_ms) - F.col("__first")) / step_ms).cast("long") - 1
    seg = sparse.withColumn("__r0", r0).withColumn("__r1", seg_end)
    blk = F.explode(F.sequence((F.col("__r0") / B).cast("long"), (F.col("__r1") / B).cast("long")))
    seg = seg.withColumn("__b", blk)
    lo = F.greatest(F.col("__r0"), F.col("__b") * B)
    hi = F.least(F.col("__r1"), F.col("__b") * B + (B - 1))
    pieces = F.array(
        F.struct(F.col("__b").alias("block"), lo.alias("lo"), hi.alias("hi"), F.lit(False).alias("is_halo")),
        F.struct((F.col("__b") + 1).alias("block"), F.greatest(lo, F.col("__b") * B + (B - H)).alias("lo"),
                 hi.alias("hi"), F.lit(True).alias("is_halo")),
        F.struct((F.col("__b") - 1).alias("block"), lo.alias("lo"),
                 F.least(hi, F.col("__b") * B + (ahead_rows - 1)).alias("hi"), F.lit(True).alias("is_halo")),
    )
    seg = (seg.select("*", F.explode(pieces).alias("__p"))
           .filter((F.col("__p.lo") <= F.col("__p.hi")) & (F.col("__p.block") >= 0)))
    if not include_last:
        seg = seg.withColumn("__last", F.col("__last") - step_ms)
    seg = seg.select(*keys, "open", "high", "low", "volume", "vwap", "__close", "__first", "__last", "__r0",
                     F.col("__p.block").alias("block"), F.col("__p.lo").alias("__lo"),
                     F.col("__p.hi").alias("__hi"), F.col("__p.is_halo").alias("is_halo"))
    # The pieces are small but expand to every grid row after this exchange, so
    # the partition count is pinned: adaptive execution must not coalesce it
    # by the pieces' size.
    parts = int(candles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return seg.repartition(parts, *keys, "block")


def fill_gaps_blocked(candles: DataFrame, step_ms: int = 60_000, include_last: bool = True,
                      keys: list[str] | None = None, block_rows: int = BLOCK_ROWS,
                      halo_rows: int = HALO_ROWS, ahead_rows: int = 0) -> DataFrame:
    """Gap-filled series laid out in ``(key, block)`` partitions with halo rows.

    Output columns: the series keys, ``timestamp``, the candle values,
    ``is_filled``, ``row_index`` (0 at the series' first row), ``block``
    (``row_index // block_rows``), ``is_halo`` (a copy of one of the last
    ``halo_rows`` rows of the previous block, or of the first ``ahead_rows``
    rows of the next block) and ``series_rows`` (rows in the whole series).  Rows are hash-partitioned on
    ``(key, block)``; window operators over ``partitionBy(key, block)``
    reuse that exchange.

    Fill rules: a missing or NULL close takes the previous close; missing or
    NULL open, high, low and vwap take that close; missing or NULL volume is
    0.  Input times must lie on the grid.

    The window that finds each candle's successor runs over the sparse
    candles.  Each gap is cut into block-aligned pieces and only those
    pieces are shuffled; the grid rows are generated after the exchange, at
    most one block per array.
    """
    keys = keys or ["product_id"]
    seg = series_pieces(candles, step_ms, include_last, keys, block_rows, halo_rows, ahead_rows)
    rows = seg.withColumn("row_index", F.explode(F.sequence("__lo", "__hi")))
    filled = F.col("row_index") != F.col("__r0")
    close = F.col("__close")

    def value(c: str) -> Column:
        return F.when(filled, close).otherwise(F.coalesce(F.col(c), close)).alias(c)

    ts = F.col("__first") + F.col("row_index") * step_ms
    out = rows.select(
        *keys, ts.alias("timestamp"),
        value("open"), value("high"), value("low"), close.alias("close"),
        F.when(filled, F.lit(0.0)).otherwise(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
        value("vwap"), filled.alias("is_filled"), "row_index", "block", "is_halo",
        ((F.col("__last") - F.col("__first")) / step_ms + 1).cast("long").alias("series_rows"),
    )
    return out.filter(F.col("row_index") < F.col("series_rows"))


def own_rows(blocked: DataFrame) -> DataFrame:
    """Drop halo copies and the layout columns, leaving one row per grid step."""
    return blocked.filter(~F.col("is_halo")).drop("block", "is_halo", "series_rows")


def fill_gaps(candles: DataFrame, step_ms: int = 60_000, include_last: bool = True,
              keys: list[str] | None = None, with_row_index: bool = False,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per grid step from each series' first to last candle, with ``datetime``.

    ``keys`` name a series (default ``product_id``; ``[product_id, split]``
    fills each split on its own).  See :func:`fill_gaps_blocked` for the fill
    rules and the layout; ``include_last=False`` drops each series' last row.
    """
    keys = keys or ["product_id"]
    blocked = fill_gaps_blocked(candles, step_ms, include_last, keys, block_rows=block_rows, halo_rows=0)
    out = own_rows(blocked)
    cols = [*keys, *[c for c in CANDLE_COLUMNS if c not in keys],
            ms_to_timestamp("timestamp").alias("datetime"), "is_filled"]
    if with_row_index:
        cols.append("row_index")
    return out.select(*cols)


def check_horizon(window_sec: int, prediction_window_sec: int) -> int:
    """Label horizon in candles; the horizon must be a whole number of candles."""
    if prediction_window_sec <= 0 or prediction_window_sec % window_sec != 0:
        raise ValueError(f"prediction_window_sec={prediction_window_sec} is not a whole multiple "
                         f"of window_sec={window_sec}")
    return prediction_window_sec // window_sec


def forward_return(filled: DataFrame, h: int, keys: list[str] | None = None, keep_null: bool = False) -> DataFrame:
    """``target = close[t+h] / close[t] - 1``; rows without a target are dropped unless ``keep_null``.

    On a blocked series (``keys`` ending in ``block``) the layout must carry
    at least ``h`` rows of look-ahead halo.
    """
    keys = keys or ["product_id", "block"]
    target = F.try_subtract(F.try_divide(F.lead("close", h).over(_by(keys)), F.col("close")), F.lit(1.0))
    out = filled.withColumn("target", target)
    return out if keep_null else out.filter(F.col("target").isNotNull())


def trailing_return(col: str, h: int, keys: list[str] | None = None) -> Column:
    """``close[t] / close[t-h] - 1``; NULL when the earlier close is 0 or missing."""
    keys = keys or ["product_id", "block"]
    return F.try_subtract(F.try_divide(F.col(col), F.lag(col, h).over(_by(keys))), F.lit(1.0))


def time_split(candles: DataFrame, last_n_days_to_test: int = 7) -> DataFrame:
    """``split`` = 'train' before the product's last time minus N days, else 'test'.

    The cutoffs are a per-product aggregate (partial maxima in every task)
    joined back; adaptive execution broadcasts that one-row-per-product table
    when its measured size allows.  No product's candles are gathered into
    one window task.
    """
    cutoffs = candles.groupBy("product_id").agg(
        (F.max("timestamp") - last_n_days_to_test * DAY_MS).alias("__cutoff"))
    joined = candles.join(cutoffs, "product_id")
    split = F.when(F.col("timestamp") < F.col("__cutoff"), "train").otherwise("test")
    return joined.withColumn("split", split).drop("__cutoff").select(*candles.columns, "split")


def time_series_folds(grid: DataFrame, k: int = 3, gap: int = 0) -> DataFrame:
    """Expanding folds per series over a filled grid (``product_id, timestamp, row_index, series_rows``).

    With ``n`` rows and ``m = n // (k+1)``, fold ``i`` tests rows
    ``n-(k-i)m .. n-(k-i-1)m-1`` and trains on rows ``< n-(k-i)m-gap``.  Row
    numbers come from the grid (no global numbering or sort); each row is
    expanded only into the folds it belongs to.
    """
    g = grid.select("product_id", "timestamp", F.col("row_index").alias("r"), F.col("series_rows").alias("n"))
    g = g.withColumn("m", (F.col("n") / (k + 1)).cast("long"))
    start = F.col("n") - k * F.col("m")
    test_fold = F.when((F.col("m") > 0) & (F.col("r") >= start), ((F.col("r") - start) / F.col("m")).cast("int"))
    # Train folds: every i with r < n - (k - i) m - gap, i.e. i > k - (n - r - gap) / m.
    lowest = F.greatest(F.lit(0), (F.floor(F.lit(k) - (F.col("n") - F.col("r") - gap) / F.col("m")) + 1).cast("int"))
    train_folds = F.when((F.col("m") > 0) & (lowest <= k - 1), F.sequence(lowest, F.lit(k - 1)))
    tests = g.filter(test_fold.isNotNull()).select("product_id", test_fold.alias("fold"), "timestamp",
                                                   F.lit("test").alias("role"))
    trains = g.select("product_id", F.explode(train_folds).alias("fold"), "timestamp", F.lit("train").alias("role"))
    return tests.unionByName(trains)
