"""Whitening of embeddings: project them on the leading principal components, each scaled to unit variance.

The sums and the centred covariance are gathered in tasks.  The covariance matrix has one row per dimension, so the
eigenproblem is solved in one place: Householder reflections make the matrix tridiagonal, bisection on
Sturm counts finds its leading eigenvalues, and inverse iteration their vectors, kept orthogonal within clusters
of close values.  The components then travel to the tasks that project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed, materialize

EPS = np.finfo(float).eps
GRID, ORIGIN = 1024, 100_000


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ tridiagonal @ q.T``, by Householder reflections."""
    a, size = np.array(matrix, dtype=float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        p = a[k + 1:, k + 1:] @ v
        p -= (v @ p) * v
        a[k + 1:, k + 1:] -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling: halve each one's interval by how many eigenvalues lie below its middle."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)
    tiny = max(np.abs(low).max(), np.abs(high).max(), np.finfo(float).tiny) * EPS ** 2
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, dtype=int), np.ones(count)
        for d, b in zip(diagonal, np.append(0, off)):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)


def solved(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; vanishing pivots count as ``tiny``."""
    size = len(diagonal)
    rows = np.zeros((size, 3))
    rows[:, 0], rows[:-1, 1], x = diagonal, off, right.copy()
    for i in range(size - 1):
        under = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(under[0]) > abs(rows[i, 0]):
            rows[i], under = under, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        rows[i, 0] = rows[i, 0] or tiny
        factor = under[0] / rows[i, 0]
        rows[i + 1] = [under[1] - factor * rows[i, 1], under[2] - factor * rows[i, 2], 0]
        x[i + 1] -= factor * x[i]
    rows[-1, 0] = rows[-1, 0] or tiny
    for i in range(size - 1, -1, -1):
        later = rows[i, 1:1 + size - 1 - i] @ x[i + 1:i + 3]
        x[i] = (x[i] - later) / (rows[i, 0] if abs(rows[i, 0]) > tiny else np.copysign(tiny, rows[i, 0]))
    return x


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_values(diagonal, off, count)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    vectors, random = np.zeros((len(diagonal), count)), np.random.default_rng(3)
    for k, value in enumerate(values):
        cluster = vectors[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * size]
        x = random.standard_normal(len(diagonal))
        for _ in range(4):
            for _ in range(2):
                x -= cluster @ (cluster.T @ x)
            x = solved(diagonal - value, off, x / np.linalg.norm(x), EPS * size)
        for _ in range(2):
            x -= cluster @ (cluster.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values, q @ vectors


@dataclass
class Whitening:
    """A fitted projection: row count, sums per dimension, eigenvalues, unit components (columns) and total variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float

    def explained(self) -> list[float]:
        return (self.values / (self.variance or 1.0)).tolist()


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Row count and exact sums per dimension of the integer vectors ``x``; no rows give 0 and an empty list."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                yield pa.RecordBatch.from_pydict({"place": np.arange(-1, x.shape[1], dtype=np.int32), "total": np.append(len(x), x.sum(0))})
    sums = rows.select("x").mapInArrow(add, "place int, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    return (int(sums[0].total), [int(s.total) for s in sums[1:]]) if sums else (0, [])


def centred_covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of the vectors ``x`` with divisor ``n``; every task centres its rows before it multiplies them."""
    mean = np.array([s / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch.column("x")) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(mean), dtype=np.int32), "products": total.tolist()})

    def add(part: pa.Table) -> pa.Table:
        return pa.table({"place": part["place"][:1], "products": [matrix(part["products"].combine_chunks()).sum(0)]})

    shape = "place int, products array<double>"
    whole = rows.select("x").mapInArrow(multiply, shape).groupBy("place").applyInArrow(add, shape).collect()
    return np.array([r.products for r in sorted(whole)]) / n


def fit_whitening(rows: DataFrame, count: int) -> Whitening | None:
    """Fit on the integer vectors ``x`` of all rows, all of one length; None without rows.

    There are at most as many components as dimensions.
    """
    n, sums = column_sums(rows)
    if not sums:
        return None
    covariance = centred_covariance(rows, n, sums)
    values, components = leading_components(covariance, min(count, len(sums)))
    return Whitening(n, sums, values, components, float(np.trace(covariance)))


def squared_lengths(centred: np.ndarray) -> list[int]:
    """Exact sums of squares per row; each number is cut in halves whose products fit 64 bits."""
    high, low = centred >> 24, centred & 0xFFFFFF
    parts = [(a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(a << 48) + (b << 25) + c for a, b, c in zip(*parts)]


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, the row's coordinates, and ``deviation``, the exact squared length of ``n * x - sums``.

    A component without variance (fewer distinct vectors than components) has coordinate 0.
    """
    from decimal import Decimal
    spread = fitted.values > fitted.values[0] * 1e-13
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, fitted.values, 1)), 0)
    sums, mean = np.array(fitted.sums, dtype=np.int64), np.array([s / fitted.n for s in fitted.sums])

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        deviation = pa.array([Decimal(d) for d in squared_lengths(fitted.n * x - sums)], pa.decimal128(38, 0))
        return pa.StructArray.from_arrays(
            [deviation, pa.array(((x - mean) @ fitted.components * scale).tolist(), pa.list_(pa.float64()))],
            ["deviation", "whitened"])

    return rows.withColumn("own", project("x")).select(*rows.columns, "own.*")


def finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def identity_error(rows: DataFrame, count: int) -> float:
    """Largest entry by which the covariance of ``whitened`` over all rows differs from the identity matrix."""
    pairs = list(combinations_with_replacement(range(count), 2))
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Whiten all embeddings, whose entries are first put on a grid of 1/1024 so that sums are exact.

    One row per vector and component: vec_id, component (from 1), n, deviation (see ``whiten``; null beyond 64 bits),
    whitened, explained (the component's share of the variance) and identity_error.  Null vectors and those with a
    null or non-finite entry are left out, as are those whose length is not the most frequent one (of equally
    frequent ones the longest).  Repeated vectors count each time.  An empty table gives no rows.
    """
    usable = landed(spark, tables_dir, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = usable.where(F.size("embedding") == (lengths.size if lengths else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + ORIGIN).alias("x"))
    fitted = fit_whitening(rows, components)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], shape)
    out = materialize(whiten(rows, fitted).drop("x"), "whitened")
    shares = F.array(*map(F.lit, fitted.explained()))
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", shares[F.col("i")].alias("explained"),
        F.lit(identity_error(out, len(fitted.values))).alias("identity_error"))
