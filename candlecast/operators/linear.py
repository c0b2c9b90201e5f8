"""L1-regularised linear regression for many groups at once, from per-group Gram statistics.

Fitting one Lasso per product (and per fold when tuning) needs only each
group's sufficient statistics: the row count, the feature and label sums,
and the sums of all feature products.  They are computed for every group in
one hash aggregate with map-side partial sums, so a hot product is
pre-aggregated in every task and no group's rows are ever gathered.  The
small standardised problems are then solved by coordinate descent in one task
per group; only the weights reach the driver.

The model matches ``StandardScaler`` (population deviation) followed by an
L1 regression with intercept that minimises
``1/(2n) * ||y - b - Z w||^2 + alpha * ||w||_1`` on the standardised
features ``Z``; a constant feature gets weight 0.  Scoring is a built-in
expression ``b + sum(w_j * (x_j - mean_j) / std_j)`` joined to the rows by
group, so predictions never leave the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def gram_statistics(df: DataFrame, group: list[str], features: list[str], label: str) -> DataFrame:
    """One row per group: ``n``, ``sx`` (feature sums), ``sy``, ``syy``, ``sxy`` and ``sxx`` (upper triangle).

    Rows with a NULL feature or label are left out.
    """
    k = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    rows = df.dropna(subset=[*features, label])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx_{i}") for i in range(k)]
    aggs += [F.sum(x[i] * y).alias(f"sxy_{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx_{i}_{j}") for i, j in _pairs(k)]
    stats = rows.groupBy(*group).agg(*aggs)
    return stats.select(
        *group, "n", "sy", "syy",
        F.array(*[F.col(f"sx_{i}") for i in range(k)]).alias("sx"),
        F.array(*[F.col(f"sxy_{i}") for i in range(k)]).alias("sxy"),
        F.array(*[F.col(f"sxx_{i}_{j}") for i, j in _pairs(k)]).alias("sxx"),
    )


def solve_lasso(n: int, sx, sy: float, sxy, sxx, alpha: float, tol: float = 1e-10,
                max_iter: int = 10_000, start: np.ndarray | None = None) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Coordinate descent on one group's statistics, from the weights ``start`` (zero when None).

    Returns ``(intercept, weights, means, stds)`` where the weights apply to
    standardised features ``(x - mean) / std``.
    """
    k = len(sx)
    sx = np.asarray(sx, dtype="float64")
    sxy = np.asarray(sxy, dtype="float64")
    full = np.zeros((k, k))
    iu = np.triu_indices(k)
    full[iu] = np.asarray(sxx, dtype="float64")
    full = full + np.triu(full, 1).T
    mean = sx / n
    ymean = sy / n
    cov = full / n - np.outer(mean, mean)
    var = np.clip(np.diag(cov), 0.0, None)
    std = np.sqrt(var)
    live = std > 1e-12 * np.maximum(1.0, np.abs(mean))
    safe = np.where(live, std, 1.0)
    gram = cov / np.outer(safe, safe)
    corr = (sxy / n - mean * ymean) / safe
    w = np.zeros(k) if start is None else start.copy()
    for _ in range(max_iter):
        biggest = 0.0
        for j in np.flatnonzero(live):
            rho = corr[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / gram[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return float(ymean), w, mean, safe


def fit_lasso_groups(stats: DataFrame, group: list[str], alphas: list[float]) -> DataFrame:
    """Solve every group's Lasso for every ``alpha``; one row per group and alpha.

    Columns: the group keys, ``alpha``, ``intercept`` and, per feature
    position, ``weight``, ``mean`` and ``std`` arrays, plus ``n``.
    """
    return fit_lasso_expanding(stats.withColumn("__fold", F.lit(0)), group, "__fold", 1, alphas).drop("fold")


def fit_lasso_expanding(stats: DataFrame, group: list[str], first_fold: str, folds: int,
                        alphas: list[float]) -> DataFrame:
    """Solve expanding-window folds from statistics grouped by each row's first training fold.

    A row whose first training fold is ``j`` trains every fold ``i >= j``, so
    fold ``i``'s statistics are the sum over ``j <= i``: the rows are never
    copied per fold.  One output row per group, fold and alpha (``fold``
    replaces ``first_fold``).  Strong penalties are solved first and their
    weights start the weaker ones.
    """
    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        key, out = [parts[g].iloc[0] for g in group], []
        for fold in range(folds):
            seen = parts[parts[first_fold] <= fold]
            if seen["n"].sum() == 0:
                continue
            sums = [seen[c].sum() for c in ("n", "sx", "sy", "sxy", "sxx")]
            w = None
            for a in sorted(alphas, reverse=True):
                b, w, mu, sd = solve_lasso(int(sums[0]), *sums[1:], a, start=w)
                out.append((*key, fold, float(a), b, w.tolist(), mu.tolist(), sd.tolist(), int(sums[0])))
        return pd.DataFrame(out, columns=[*group, "fold", "alpha", "intercept", "weight", "mean", "std", "n"])

    types = {f.name: f.dataType.simpleString() for f in stats.schema.fields}
    schema = ", ".join([f"`{g}` {types[g]}" for g in group] +
                       ["fold INT", "alpha DOUBLE", "intercept DOUBLE", "weight ARRAY<DOUBLE>", "mean ARRAY<DOUBLE>",
                        "std ARRAY<DOUBLE>", "n BIGINT"])
    # The weights are bounded by groups x folds x alphas and are used in several places, so they are solved once.
    solved = stats.groupBy(*group).applyInPandas(solve, schema).collect()
    return stats.sparkSession.createDataFrame(solved, schema)


def linear_prediction(features: list[str]) -> Column:
    """``intercept + sum(weight[j] * (x_j - mean[j]) / std[j])`` over the joined model columns."""
    total = F.col("intercept")
    for j, c in enumerate(features):
        total = total + F.col("weight")[j] * (F.col(c) - F.col("mean")[j]) / F.col("std")[j]
    return total
