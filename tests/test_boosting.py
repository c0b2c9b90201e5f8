"""Boosted trees and per-product fits on made-up rows with a planted signal."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from candlecast.operators import boosting
from candlecast.operators.boosting import TreeSettings
from candlecast.operators.linear import solve_lasso


def test_settings_out_of_range_are_rejected():
    for wrong in ({"trees": 0}, {"l2": -1}, {"rows": 0}, {"columns": 1.5}):
        with pytest.raises(ValueError):
            TreeSettings(**wrong)


def test_nodes_of_a_large_model_take_little_memory():
    draw = np.random.default_rng(5)
    x, y = draw.normal(size=(20_000, 3)), draw.normal(size=20_000)
    edges = boosting.bin_edges(x)
    trees = list(boosting.boosted(boosting.binned(x, edges), y, boosting.TreeSettings(4, 30, leaf_rows=2)))
    tracemalloc.start()
    nodes = boosting.node_list(trees, edges, ["a", "b", "c"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(nodes) == sum(len(t.value) for t in trees) > 20_000
    assert peak + nodes.nbytes < 100 * len(nodes)
    root = nodes[0].as_py()
    assert root == {"tree": 0, "node": 0, "feature": "abc"[trees[0].feature[0]], "below": 1, "otherwise": 2, "leaf": None,
                    "threshold": edges[trees[0].feature[0]][trees[0].cut[0]]}
