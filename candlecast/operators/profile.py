"""Dataset profiles: null counts, split sizes, label histograms, errors and fingerprints.

All are hash aggregates with map-side partial aggregation; only per-group
results (a handful of numbers per product) leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlecast.operators.candles import CANDLE_COLUMNS


def null_profile(df: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """Per group and column: ``missing`` NULL count, ``rows`` and ``pct = 100 * missing / rows``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns] + [F.count(F.lit(1)).alias("__rows")]
    counts = df.groupBy(*group).agg(*aggs)
    long = counts.unpivot([*group, "__rows"], columns, "column_name", "missing")
    return long.select(*group, "column_name", F.col("missing").cast("bigint").alias("missing"),
                       F.col("__rows").cast("bigint").alias("rows"),
                       (F.col("missing") * 100.0 / F.col("__rows")).alias("pct"))


def mean_absolute_error(df: DataFrame, label: str, prediction: str | Column, group: list[str],
                        name: str = "mae") -> DataFrame:
    """``mean |label - prediction|`` and ``n`` over rows where both are defined, per group."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    err = F.abs(F.col(label) - pred)
    return (df.select(*group, err.alias("__err")).filter(F.col("__err").isNotNull())
            .groupBy(*group).agg(F.avg("__err").alias(name), F.count(F.lit(1)).alias("n")))


def histogram(df: DataFrame, value: str, group: list[str], n_bins: int = 30) -> DataFrame:
    """Counts in ``n_bins`` equal-width bins from each group's min to max, empty bins included.

    Bin ``i`` (1-based) holds ``lo + (i-1) w <= x < lo + i w``; the last bin
    also holds ``x = hi``; if ``lo = hi`` every value is in bin 1.  The
    per-group bounds are a small aggregate joined back (broadcast by the
    adaptive planner when its measured size allows).
    """
    bounds = df.groupBy(*group).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / n_bins
    joined = df.select(*group, value).join(bounds, group)
    guess = F.floor((F.col(value) - F.col("__lo")) / width).cast("int") + 1
    b = F.col("__b")
    lower = F.col("__lo") + (b - 1) * width
    upper = F.col("__lo") + b * width
    binned = joined.withColumn("__b", F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(guess, F.lit(1)), F.lit(n_bins))))
    binned = binned.withColumn("__b", F.when((width > 0) & (F.col(value) < lower) & (b > 1), b - 1)
                               .when((width > 0) & (F.col(value) >= upper) & (b < n_bins), b + 1).otherwise(b))
    counts = binned.groupBy(*group, F.col("__b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*group, "__lo", "__hi", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    w = (F.col("__hi") - F.col("__lo")) / n_bins
    return (grid.join(counts, [*group, "bin"], "left")
            .select(*group, F.col("bin").cast("int").alias("bin"),
                    (F.col("__lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                    (F.col("__lo") + F.col("bin") * w).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def fingerprint(df: DataFrame, group: list[str], columns: list[str] | None = None) -> DataFrame:
    """Order-independent content fingerprint per group, with its row count.

    Two 64-bit hashes of each canonical row (``-0.0`` read as ``0.0``) are
    summed as exact decimals; equal multisets of rows give equal sums, and
    different ones differ with high probability.  Sums commute, so the result
    does not depend on row order or partitioning.
    """
    columns = columns or CANDLE_COLUMNS
    canon = [F.col(c) + F.lit(0.0) if dict(df.dtypes)[c] == "double" else F.col(c) for c in columns]
    # The hash skips nulls, so which columns are null is hashed as well.
    canon.append(F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]))
    h1 = F.xxhash64(*canon).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("candlecast"), *canon).cast("decimal(38,0)")
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("__s1"), F.sum(h2).alias("__s2"))
    text = F.concat_ws("-", F.col("rows").cast("string"), F.col("__s1").cast("string"), F.col("__s2").cast("string"))
    return agg.select(*group, "rows", F.sha2(text, 256).alias("fingerprint"))
