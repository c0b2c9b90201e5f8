"""Whitening against numpy's eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from candlecast.llm.vector_whitening import leading_components, squared_lengths, whitened_embeddings

RANDOM = np.random.default_rng(5)
SPREAD = RANDOM.standard_normal((40, 12))
MATRICES = {
    "random": SPREAD.T @ SPREAD, "one": np.array([[2.0]]), "two": np.array([[2.0, 1], [1, 2]]), "equal values": np.eye(9),
    "zero": np.zeros((4, 4)), "diagonal with ties": np.diag([3.0, 3, 1, 0]), "rank one": np.ones((6, 6)),
    "close values": np.diag([1, 1 + 1e-12, 1 - 1e-12, 0.5, 0.5]) + 1e-14,
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES.keys())
def test_components_are_the_leading_eigenvectors(matrix):
    count = min(8, len(matrix))
    values, vectors = leading_components(matrix, count)
    size = max(1, abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=0, atol=1e-13 * size * len(matrix))
    assert abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)
    assert abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_squared_lengths_stay_exact_beyond_64_bits():
    centred = np.array([[2**40 + 1, -(2**45) - 7, 0], [-1, 2, 3]])
    assert squared_lengths(centred) == [(2**40 + 1) ** 2 + (2**45 + 7) ** 2, 14]


def landed(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(f"{path}/embeddings.parquet")
    return [r.asDict() for r in whitened_embeddings(spark, str(path)).collect()]


def test_whitened_rows_equal_numpy(spark, tmp_path):
    vectors = (RANDOM.standard_normal((300, 10)) * np.arange(1, 11)).astype("float32")
    vectors[7] = vectors[8]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("-inf")] + [0.0] * 9, [1.0]]
    got = landed(spark, tmp_path, [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
                 + [(1000 + i, v, None) for i, v in enumerate(odd)])
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    covariance = np.cov(x.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    want = (x - sums / n) @ components / np.sqrt(values)
    rows = sorted(got, key=lambda r: (r["vec_id"], r["component"]))
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(n) for c in range(1, 9)]
    whitened = np.array([r["whitened"] for r in rows]).reshape(n, 8)
    assert np.allclose(whitened, want * np.sign((whitened * want).sum(0)), atol=1e-9)
    assert [r["deviation"] for r in rows[::8]] == [sum(int(d) ** 2 for d in n * v - sums) for v in x]
    assert np.allclose([r["explained"] for r in rows[:8]], values / np.trace(covariance))
    assert {r["n"] for r in rows} == {n} and all(r["identity_error"] < 1e-9 for r in rows)


def test_tables_without_spread(spark, tmp_path):
    assert landed(spark, tmp_path / "none", []) == []
    same = landed(spark, tmp_path / "same", [(i, [0.5, 0.25], "") for i in range(3)])
    assert len(same) == 6 and all(r["whitened"] == 0 and r["deviation"] == 0 for r in same)
