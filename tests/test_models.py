"""Models: the grouped L1 regression and time-series folds on made-up data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from candlecast.operators import linear
from candlecast.operators import models as mops


def _kkt_gap(x: np.ndarray, y: np.ndarray, alpha: float, b: float, w: np.ndarray, mu, sd) -> float:
    """Largest violation of the Lasso optimality conditions on standardised features."""
    z = (x - mu) / sd
    r = y - b - z @ w
    g = -(z.T @ r) / len(y)
    viol = []
    for j in range(len(w)):
        if w[j] != 0:
            viol.append(abs(g[j] + alpha * np.sign(w[j])))
        else:
            viol.append(max(abs(g[j]) - alpha, 0.0))
    return max(viol + [abs(r.mean())])


def test_lasso_solution_meets_optimality_conditions():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4)) * [1.0, 10.0, 0.1, 3.0] + [5.0, -2.0, 0.0, 100.0]
    y = 0.8 * (x[:, 0] - 5.0) - 0.05 * x[:, 1] + rng.normal(scale=0.3, size=400)
    full = x.T @ x
    sxx = full[np.triu_indices(4)]
    for alpha in (1e-4, 0.05, 0.3, 5.0):
        b, w, mu, sd = linear.solve_lasso(len(y), x.sum(0), y.sum(), x.T @ y, sxx, alpha)
        assert np.allclose(sd, x.std(axis=0))
        assert _kkt_gap(x, y, alpha, b, w, mu, sd) < 1e-7
    b, w, _, _ = linear.solve_lasso(len(y), x.sum(0), y.sum(), x.T @ y, sxx, 5.0)
    assert np.all(w == 0) and abs(b - y.mean()) < 1e-12


def test_grouped_lasso_in_spark_equals_per_group_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, slope in (("A/USD", 2.0), ("B/EUR", -1.0)):
        for i in range(300):
            a, c = rng.normal(), rng.normal()
            # Made-up rows; column k is constant, so its weight must be 0.
            rows.append((g, float(a), float(c), 1.5, float(slope * a + 0.1 * c + rng.normal(scale=0.05))))
    df = spark.createDataFrame(rows, "product_id STRING, a DOUBLE, c DOUBLE, k DOUBLE, target DOUBLE")
    feats = ["a", "c", "k"]
    stats = linear.gram_statistics(df, ["product_id"], feats, "target")
    fitted = linear.fit_lasso_groups(stats, ["product_id"], [0.01]).drop("n")
    scored = df.join(fitted, "product_id").withColumn("prediction", linear.linear_prediction(feats))
    got = {r["product_id"]: r for r in fitted.collect()}
    for g in ("A/USD", "B/EUR"):
        sub = np.array([r[1:] for r in rows if r[0] == g])
        x, y = sub[:, :3], sub[:, 3]
        b, w, mu, sd = linear.solve_lasso(len(y), x.sum(0), y.sum(), x.T @ y, (x.T @ x)[np.triu_indices(3)], 0.01)
        assert np.allclose(got[g]["weight"], w, atol=1e-9) and got[g]["weight"][2] == 0.0
        live = sd.copy()
        live[2] = 1.0
        assert _kkt_gap(x[:, :2], y, 0.01, b, w[:2], mu[:2], live[:2]) < 1e-7
    preds = scored.filter(F.col("product_id") == "A/USD").select("a", "c", "prediction").collect()
    a = got["A/USD"]
    for r in preds[:20]:
        want = a["intercept"] + sum(a["weight"][j] * (v - a["mean"][j]) / a["std"][j]
                                    for j, v in enumerate([r["a"], r["c"], 1.5]))
        assert abs(r["prediction"] - want) < 1e-12


def test_positions_and_folds_match_brute_force(spark):
    # Made-up series: product P has 50 rows over two blocks, Q has 7 rows (too short for 3 folds of 2).
    rows = [("P", b, 1000 * i, i) for i, b in zip(range(50), [0] * 20 + [1] * 30)]
    rows += [("Q", 0, 1000 * i, i) for i in range(7)]
    df = spark.createDataFrame(rows, "product_id STRING, block BIGINT, timestamp BIGINT, truth INT")
    pos = mops.positions(df, ["product_id"]).collect()
    assert all(r["pos"] == r["truth"] for r in pos)
    assert {r["product_id"]: r["n"] for r in pos} == {"P": 50, "Q": 7}
    k, gap = 3, 2
    got = {(r["product_id"], r["fold"], r["timestamp"] // 1000, r["role"])
           for r in mops.assign_folds(mops.positions(df, ["product_id"]), k, gap).collect()}
    want = set()
    for p, n in (("P", 50), ("Q", 7)):
        m = n // (k + 1)
        for i in range(k):
            start = n - (k - i) * m
            want |= {(p, i, r, "test") for r in range(start, start + m)}
            want |= {(p, i, r, "train") for r in range(0, max(start - gap, 0))}
    assert got == want


def test_a_tie_or_a_failed_run_is_not_promoted(spark):
    from candlecast.operators import registry

    # Made-up runs: better, tied, worse, failed (no test MAE), and a horizon of 1.5 candles.
    runs = spark.createDataFrame(
        [(1, "A/USD", 0.1, 0.2, 60, 300), (2, "A/USD", 0.2, 0.2, 60, 300), (3, "A/USD", 0.3, 0.2, 60, 300),
         (4, "A/USD", None, 0.2, 60, 300), (5, "A/USD", 0.1, 0.2, 300, 450)],
        "run_id INT, product_id STRING, test_mae DOUBLE, baseline_test_mae DOUBLE, ohlc_window_sec INT, "
        "prediction_window_sec INT")
    got = {r.run_id: (r.promoted, r.horizon_ok) for r in registry.promotion(runs).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, True), 4: (False, True), 5: (True, False)}
