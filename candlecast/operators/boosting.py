"""Boosted regression trees on binned features.

Features are binned once.  A level of a tree is split from sums of gradients per node and bin, for all its nodes
together.  Leaves carry L1 and L2 penalties, and fitting can stop when a validation set no longer gains.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

BINS = 64
PATIENCE = 10


@dataclass(frozen=True)
class TreeSettings:
    """``rows`` and ``columns`` are the shares sampled per tree; ``l1`` and ``l2`` penalise leaf sums and leaf sizes."""

    trees: int = 100
    depth: int = 6
    rate: float = 0.3
    rows: float = 1.0
    columns: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    leaf_rows: int = 1

    def __post_init__(self):
        if self.trees < 1 or self.depth < 1 or self.rate <= 0 or min(self.l1, self.l2) < 0 or self.leaf_rows < 1 \
                or not (0 < self.rows <= 1 and 0 < self.columns <= 1):
            raise ValueError(f"settings out of range: {asdict(self)}")


def random_settings(count: int, seed: int) -> list[TreeSettings]:
    """Seeded settings: trees 50 to 500, depth 3 to 50, samples 0.5 to 1; rate 1e-4 to 0.1 and penalties 1e-5 to 10 on a log scale.

    Leaves hold at least 20 rows, so that deep trees don't learn single minutes.
    """
    draw = random.Random(seed)

    def log_scale(low: float, high: float) -> float:
        return math.exp(draw.uniform(math.log(low), math.log(high)))

    return [TreeSettings(draw.randint(50, 500), draw.randint(3, 50), log_scale(1e-4, 0.1), draw.uniform(0.5, 1),
                         draw.uniform(0.5, 1), log_scale(1e-5, 10), log_scale(1e-5, 10), 20) for _ in range(count)]


def bin_edges(x: np.ndarray) -> list[np.ndarray]:
    """Up to ``BINS - 1`` ascending limits per column of ``x``, at equal shares of its rows."""
    shares = np.arange(1, BINS) / BINS
    return [np.unique(np.quantile(column, shares, method="higher")) for column in x.T]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, one row per column of ``x``: how many limits are not above the value."""
    return np.array([np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)], dtype=np.uint8)


@dataclass
class Tree:
    """Nodes in breadth-first order; the children of a split are ``below`` (bin up to ``cut``) and the next node."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The value of the leaf that each column of ``bins`` reaches."""
        at, moving = np.zeros(bins.shape[1], dtype=np.int64), np.arange(bins.shape[1])
        while moving.size:
            node = at[moving]
            inner = self.feature[node] >= 0
            moving, node = moving[inner], node[inner]
            at[moving] = self.below[node] + (bins[self.feature[node], moving] > self.cut[node])
        return self.value[at]


def shrunk(total: np.ndarray, settings: TreeSettings) -> np.ndarray:
    return np.sign(total) * np.maximum(np.abs(total) - settings.l1, 0)


def bin_sums(bins: np.ndarray, gradient: np.ndarray, rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Gradients and row counts of ``rows`` per feature, ``group`` and bin."""
    out = np.empty((len(bins), 2, groups, BINS))
    own, first = gradient[rows], group * BINS
    for f, column in enumerate(bins):
        key = first + (column if len(rows) == len(column) else column[rows])
        out[f, 0] = np.bincount(key, own, groups * BINS).reshape(groups, BINS)
        out[f, 1] = np.bincount(key, minlength=groups * BINS).reshape(groups, BINS)
    return out


def best_splits(sums: np.ndarray, settings: TreeSettings) -> tuple[np.ndarray, np.ndarray]:
    """Feature and last bin of the lower side of every node's best split; feature -1 where none gains."""
    def score(total: np.ndarray, count: np.ndarray) -> np.ndarray:
        return shrunk(total, settings) ** 2 / np.maximum(count + settings.l2, 1e-12)

    total, count = sums[0].sum(2)[:, :, None]
    whole = score(total, count)[:, 0]
    best, chosen, place = 1e-9 * whole, np.full(len(whole), -1), np.zeros(len(whole), dtype=np.int64)
    for f, (left, n) in enumerate(sums[:, :, :, :-1].cumsum(3)):
        gain = score(left, n) + score(total - left, count - n)
        gain[(n < settings.leaf_rows) | (count - n < settings.leaf_rows)] = 0
        at = gain.argmax(1)
        top = gain[np.arange(len(at)), at] - whole
        better = top > best
        best, chosen, place = np.where(better, top, best), np.where(better, f, chosen), np.where(better, at, place)
    return chosen, place


def grow(bins: np.ndarray, gradient: np.ndarray, settings: TreeSettings,
         draw: np.random.Generator) -> tuple[Tree, np.ndarray]:
    """One tree that lowers the squared error whose ``gradient`` is prediction minus label, and the node of each row.

    Of two children only the smaller one's rows are summed; the other's sums are the rest of the parent's.
    The sums of a level take 1 KB per node and feature.
    """
    columns, size = bins.shape
    used = np.sort(draw.permutation(columns)[:max(1, round(columns * settings.columns))])
    seen = bins[used] if len(used) < columns else bins
    sampled = draw.random(size) < settings.rows if settings.rows < 1 else np.ones(size, dtype=bool)
    rows = np.flatnonzero(sampled)
    sums = bin_sums(seen, gradient, rows, np.zeros(len(rows), dtype=np.int64), 1)
    reached, rows, node, made = np.zeros(size, dtype=np.int64), np.arange(size), np.zeros(size, dtype=np.int64), 1
    feature, cut, below, value = [], [], [], []
    for level in range(settings.depth + 1):
        total, count = sums[0].sum(2)
        chosen, place = best_splits(sums, settings) if level < settings.depth else (np.full(len(total), -1), 0 * total.astype(int))
        split = chosen >= 0
        pair = np.cumsum(split) - 1
        feature.append(np.where(split, used[chosen], -1))
        cut.append(place)
        below.append(np.where(split, made + 2 * pair, -1))
        value.append(np.where(split, 0, -settings.rate * shrunk(total, settings) / np.maximum(count + settings.l2, 1e-12)))
        if not split.any():
            break
        if not split.all():
            stays = split[node]
            rows, node = rows[stays], node[stays]
        upper = seen.ravel().take((chosen * size)[node] + rows) > place.astype(np.uint8)[node]
        node = (2 * pair)[node] + upper
        reached[rows] = made + node
        made += 2 * (pair[-1] + 1)
        parents = sums[:, :, split]
        order = np.arange(parents.shape[2])
        left = parents[chosen[split], 1, order].cumsum(1)[order, place[split]]
        upper_smaller = left > count[split] / 2
        summed = np.column_stack([~upper_smaller, upper_smaller]).ravel()[node]
        if settings.rows < 1:
            summed &= sampled[rows]
        needed = 1 if level + 1 == settings.depth else len(used)  # leaves need their totals only
        smaller = bin_sums(seen[:needed], gradient, rows[summed], node[summed] >> 1, len(left))
        sums = np.empty((needed, 2, 2 * len(left), BINS))
        own = 2 * order + upper_smaller
        sums[:, :, own] = smaller
        sums[:, :, own ^ 1] = parents[:needed] - smaller
    kinds = (np.int16, np.uint8, np.int32, np.float64)
    return Tree(*(np.concatenate(part).astype(kind) for part, kind in zip((feature, cut, below, value), kinds))), reached


def boosted(bins: np.ndarray, y: np.ndarray, settings: TreeSettings, seed: int = 0) -> Iterator[Tree]:
    """The trees of a model one after the other; each corrects the mean label plus the trees before it."""
    draw, prediction = np.random.default_rng(seed), np.full(len(y), y.mean())
    for _ in range(settings.trees):
        tree, reached = grow(bins, prediction - y, settings, draw)
        prediction += tree.value[reached]
        yield tree


class Trial:
    """A model in the making, with its mean absolute error on rows that it does not learn from."""

    def __init__(self, settings: TreeSettings, learn: tuple[np.ndarray, np.ndarray], check: tuple[np.ndarray, np.ndarray]):
        self.trees = boosted(*learn, settings)
        self.bins, self.y = check
        self.prediction = np.full(len(self.y), learn[1].mean())
        self.made, self.kept, self.error, self.done = 0, 0, float(np.abs(self.y - self.prediction).mean()), False

    def advance(self, trees: int) -> None:
        """Add up to ``trees`` trees; ``PATIENCE`` trees in a row without any gain end the trial."""
        for _ in range(trees):
            tree = None if self.done else next(self.trees, None)
            if tree is None:
                self.done = True
                return
            self.made += 1
            self.prediction += tree.leaves(self.bins)
            error = float(np.abs(self.y - self.prediction).mean())
            if error < self.error:
                self.error, self.kept = error, self.made
            self.done = self.made - self.kept >= PATIENCE


def raced(settings: list[TreeSettings], folds: list[tuple], first: int = 4) -> tuple[int, float, int]:
    """The best settings by mean error over ``folds``: its place, that error, and the trees kept on average.

    All settings get ``first`` trees; then the better half goes on with twice as many, until the last one is done.
    """
    running = {i: [Trial(s, learn, check) for learn, check in folds] for i, s in enumerate(settings)}
    results, trees = {}, first
    while running:
        for i, trials in running.items():
            for trial in trials:
                trial.advance(trees)
            results[i] = (float(np.mean([t.error for t in trials])), i, round(np.mean([t.kept for t in trials])))
        ahead = sorted(running, key=results.get)[:max(1, len(running) // 2)]
        running = {i: running[i] for i in ahead if not all(t.done for t in running[i])}
        trees *= 2
    error, place, kept = min(results.values())
    return place, error, kept


NODE = pa.struct([("tree", pa.int32()), ("node", pa.int32()), ("feature", pa.string()), ("threshold", pa.float64()),
                  ("below", pa.int32()), ("otherwise", pa.int32()), ("leaf", pa.float64())])


def node_list(trees: list[Tree], edges: list[np.ndarray], names: list[str]) -> pa.StructArray:
    """All nodes as saved models hold them: a row goes ``below`` if its feature is less than the threshold.

    A model of deep trees has millions of nodes, so none becomes a Python object.
    """
    limits = np.zeros((len(names), BINS))
    for f, own in enumerate(edges):
        limits[f, :len(own)] = own
    parts = []
    for t, tree in enumerate(trees):
        leaf = tree.feature < 0
        parts.append(pa.StructArray.from_arrays([
            pa.array(np.full(len(leaf), t, dtype=np.int32)), pa.array(np.arange(len(leaf), dtype=np.int32)),
            pa.array(names, pa.string()).take(pa.array(tree.feature, mask=leaf)),
            pa.array(limits[tree.feature, tree.cut], mask=leaf), pa.array(tree.below, pa.int32(), mask=leaf),
            pa.array(tree.below + 1, pa.int32(), mask=leaf), pa.array(tree.value, mask=~leaf)], fields=list(NODE)))
    return pa.concat_arrays(parts) if parts else pa.array([], NODE)
