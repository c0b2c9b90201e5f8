"""Positions and expanding folds of time series, model errors, and penalties to try."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, keys: list[str], block: str = "block") -> DataFrame:
    """Add ``pos`` (0-based position in time order within ``keys``) and ``n`` (rows in ``keys``).

    Rows are counted per ``(keys, block)``; each block's offset is the
    running total of the earlier blocks (a small table), and a row's
    position is its offset plus its rank inside its block.  No window ever
    spans a whole series.
    """
    counts = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("__c"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(*keys, block, F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__off"),
                            F.sum("__c").over(whole).alias("n"))
    local = F.row_number().over(Window.partitionBy(*keys, block).orderBy("timestamp")) - 1
    return (df.withColumn("__local", local).join(offsets, [*keys, block])
            .withColumn("pos", F.col("__off") + F.col("__local")).drop("__local", "__off"))


def assign_folds(df: DataFrame, k: int, gap: int = 0) -> DataFrame:
    """Expanding time-series folds over rows with ``pos`` and ``n``: one row per (row, fold) with ``role``.

    ``m = n // (k + 1)``; fold ``i`` tests positions ``n-(k-i)m .. n-(k-i-1)m-1``
    and trains on positions ``< n-(k-i)m-gap``.  Rows in no fold are absent.
    """
    m = (F.col("n") / (k + 1)).cast("long")
    start = F.col("n") - k * m
    test_fold = F.when((m > 0) & (F.col("pos") >= start), ((F.col("pos") - start) / m).cast("int"))
    lowest = F.greatest(F.lit(0), (F.floor(F.lit(k) - (F.col("n") - F.col("pos") - gap) / m) + 1).cast("int"))
    train_folds = F.when((m > 0) & (lowest <= k - 1), F.sequence(lowest, F.lit(k - 1)))
    tests = df.filter(test_fold.isNotNull()).withColumn("fold", test_fold).withColumn("role", F.lit("test"))
    trains = (df.withColumn("fold", F.explode(train_folds)).withColumn("role", F.lit("train")))
    return tests.unionByName(trains)


def fold_marks(df: DataFrame, k: int, gap: int = 0) -> DataFrame:
    """Add ``first_train_fold`` (the first fold whose training rows include the row) and ``test_fold``.

    The row trains every fold from ``first_train_fold`` to ``k - 1`` and is
    tested in ``test_fold``; either is NULL when it does not apply.  Same
    folds as :func:`assign_folds`, without one copy of a row per fold.
    """
    m = (F.col("n") / (k + 1)).cast("long")
    start = F.col("n") - k * m
    test_fold = F.when((m > 0) & (F.col("pos") >= start), ((F.col("pos") - start) / m).cast("int"))
    lowest = F.greatest(F.lit(0), (F.floor((F.col("pos") - start + gap) / m) + 1).cast("int"))
    first_train = F.when((m > 0) & (lowest <= k - 1), lowest)
    return df.withColumn("first_train_fold", first_train).withColumn("test_fold", test_fold)


def absolute_errors(scored: DataFrame, group: list[str], label: str = "target",
                    prediction: str = "prediction") -> DataFrame:
    """``mae`` and ``n`` per group, with the zero-change baseline's ``baseline_mae`` on the same rows."""
    return scored.groupBy(*group).agg(
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
        F.avg(F.abs(F.col(label))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n"))


def sample_alphas(trials: int, seed: int = 42, low: float = 1e-4, high: float = 10.0) -> list[float]:
    """Seeded log-uniform L1 strengths in ``[low, high]``."""
    rng = random.Random(seed)
    return [math.exp(rng.uniform(math.log(low), math.log(high))) for _ in range(trials)]
