"""Benchmark passages and their paraphrases in a corpus, found by latent semantic retrieval.

The terms are the words of the benchmark.  A first pass writes each document as a
sequence of term numbers, a second counts the documents of each term, and a third
runs a randomised singular value decomposition of the TF-IDF passages: every task
multiplies its passages with a random matrix and the sums meet in one small table.
Passages near a benchmark item in the latent space are then aligned with it by a
weighted longest common subsequence, and the item's last sentence, which holds the
answer, is checked on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed, materialize
from candlecast.llm.text_hashing import PUNCTUATION, text_slices, word_hashes

RANK = 48
WORDS_AT_ONCE = 50_000
COMPARED_AT_ONCE = 1 << 21  # passages times items
SCALES = (8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)  # words of a passage; an item or part is sought in the first that holds it
LATENT_SHARE = 0.35  # of an item's own length in the latent space, held by a passage
SHARE, SHARE_WITH_ANSWER = 0.75, 0.6


@dataclass
class Items:
    """Benchmark items as term sequences.  ``answers`` holds where the last sentence of each starts."""

    ids: list[int]
    terms: np.ndarray  # sorted word hashes; a word's term number is its place here plus one
    words: list[np.ndarray]
    answers: list[int]


def read_items(benchmark: DataFrame) -> Items:
    """The benchmark, which is a query set and fits the driver.  Null and empty items are left out."""
    rows = [r for r in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").collect() if r.text]
    hashed, answers, kept = [], [], []
    for row in rows:
        _, data, offsets = next(text_slices(pa.array([row.text])))
        words, _, starts = word_hashes(data, offsets, PUNCTUATION)
        if len(words):
            body = row.text.rstrip(" .!?\n")
            last = len(body[:max(body.rfind(c) for c in ".!?\n") + 1].encode())
            hashed.append(words)
            answers.append(int(np.searchsorted(starts, last)))
            kept.append(row.item_id)
    terms = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
    return Items(kept, terms, [np.searchsorted(terms, w) + 1 for w in hashed], answers)


def rarity_in_items(items: Items) -> np.ndarray:
    """Rarity of each term among the benchmark items: the least it counts, however many copies a corpus holds."""
    counts = np.bincount(np.concatenate([np.unique(w) for w in items.words]), minlength=len(items.terms) + 1)
    return np.log((2 + len(items.ids)) / (1 + counts))


def term_sequences(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Documents as ``doc_id`` and ``terms``, 32-bit term numbers in word order; 0 is a word outside the benchmark."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(1)):
                words, rows, _ = word_hashes(data, offsets, PUNCTUATION)
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                numbers = np.where(terms[place] == words, place + 1, 0).astype("<i4")
                found += [numbers[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "terms"])

    return docs.select("doc_id", "text").mapInArrow(number, "doc_id long, terms binary")


def runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Term numbers of many documents in one array: first row, terms, and where each document starts (with the end)."""
    held, words, first = [], 0, 0
    for row, raw in enumerate(column.to_pylist()):
        held.append(np.frombuffer(raw, "<i4"))
        words += len(held[-1])
        if words >= WORDS_AT_ONCE or row == len(column) - 1:
            yield first, np.concatenate(held), np.cumsum([0] + [len(h) for h in held])
            held, words, first = [], 0, row + 1


class Postings:
    """Where each term stands in a run of documents, and for every place the one before with the same term."""

    def __init__(self, terms: np.ndarray, size: int) -> None:
        self.terms = terms
        self.order = np.argsort(terms, kind="stable")
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=size))])
        self.before = np.full(len(terms), -1)
        again = np.flatnonzero(np.diff(terms[self.order]) == 0)
        self.before[self.order[again + 1]] = self.order[again]

    def of(self, own: np.ndarray) -> np.ndarray:
        """All places of the terms ``own``, term by term."""
        counts = self.bounds[own + 1] - self.bounds[own]
        skipped = np.repeat(self.bounds[own] - np.cumsum(counts) + counts, counts)
        return self.order[skipped + np.arange(len(skipped))]


def summed(sequences: DataFrame, add: Callable[[np.ndarray, pa.Array], None], shape: tuple[int, int]) -> np.ndarray:
    """What ``add`` puts into a table of ``shape`` over all documents: one partial table per task, summed by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add(total, batch.column(0))
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], ["row", "part"])

    parts = sequences.select("terms").mapInArrow(partial, "row long, part array<double>")
    sums = parts.groupBy("row").agg(*[F.sum(F.col("part")[k]).alias(f"c{k}") for k in range(shape[1])]).toArrow()
    result = np.zeros(shape)
    result[sums["row"].to_numpy()] = np.stack([sums[f"c{k}"].to_numpy() for k in range(shape[1])], axis=1)
    return result


def latent_terms(sequences: DataFrame, weights: np.ndarray, width: int = 32) -> np.ndarray:
    """Right singular subspace of the TF-IDF passages, one row per term (randomised range finder, one power step)."""
    rank = min(RANK, len(weights))
    random = (np.random.default_rng(5).standard_normal((len(weights), rank)) * weights[:, None]).astype(np.float32)

    def project(total: np.ndarray, column: pa.Array) -> None:
        for _, terms, starts in runs(column):
            lengths = np.diff(starts)
            place = np.arange(len(terms)) - np.repeat(starts[:-1], lengths)
            passages = place // width + np.repeat(starts[:-1] + np.arange(len(lengths)), lengths)
            known = np.flatnonzero(terms)
            if not len(known):
                continue
            terms, passages = terms[known], passages[known]
            begins = np.flatnonzero(np.diff(passages, prepend=-1))
            products = np.add.reduceat(random[terms], begins, axis=0)
            order = np.argsort(terms, kind="stable")
            of_word = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(terms)))[order]
            firsts = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total[terms[order][firsts]] += np.add.reduceat(products[of_word], firsts, axis=0)

    basis, _ = np.linalg.qr(summed(sequences, project, random.shape) * weights[:, None])
    return (basis * weights[:, None]).astype(np.float32)


def aligned_share(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the longest common subsequence of both, as a share of the item's weight."""
    best = np.zeros(len(text) + 1)
    for term in item:
        best[1:] = np.maximum(best[1:], best[:-1] + weights[term] * (text == term))
        np.maximum.accumulate(best, out=best)
    return float(best[-1] / weights[item].sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a close paraphrase of it.

    Returns doc_id, item_id, share (weight of the item's words found in order), answer_share (the same for
    its last sentence) and first_word (where the passage starts), one row per document row and item.
    A passage counts at a share of 0.75, or of 0.6 if the answer is as complete.  Case and ASCII punctuation
    are ignored.  Null and empty texts or items match nothing; items of more than 512 words are sought by
    all their parts and aligned as a whole.
    """
    items = read_items(benchmark)
    schema = "doc_id long, item_id long, share double, answer_share double, first_word long"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    sequences = materialize(term_sequences(docs, items.terms), "terms")
    size = len(items.terms) + 1

    def present(total: np.ndarray, column: pa.Array) -> None:
        for raw in column.to_pylist():
            total[np.unique(np.frombuffer(raw, "<i4"))] += 1

    counts = summed(sequences, present, (size, 1))[:, 0]
    rarity = np.maximum(np.log((1 + sequences.count()) / (1 + counts)), rarity_in_items(items))
    rarity[0] = 0
    latent = latent_terms(sequences, rarity)
    weights = rarity ** 2  # as in the dot product of two TF-IDF vectors, so that common words hardly count
    parts = [(k, part) for k, w in enumerate(items.words) for part in np.array_split(w, -(-len(w) // SCALES[-1]))]
    scale = [next(s for s in SCALES if len(w) <= s) for _, w in parts]
    mass = np.array([weights[w].sum() for _, w in parts])
    goal = np.stack([latent[w].sum(axis=0) for _, w in parts])
    goal /= (goal ** 2).sum(axis=1, keepdims=True) + 1e-30
    held_mass = SHARE_WITH_ANSWER / 2
    vocabulary = [np.unique(w) for _, w in parts]
    groups = {s: np.flatnonzero(np.array(scale) == s) for s in set(scale)}

    def well_covered(places: Postings, begins: np.ndarray, width: int, part: int) -> Iterator[int]:
        """Those of the passages with half of the part's distinct words, by weight, in or next to them."""
        own = vocabulary[part]
        worth = np.zeros(size)
        worth[own] = weights[own]
        least = 0.5 * worth.sum() * (1 - 1e-9)
        at = places.of(own)
        quarters = np.bincount(at // (width // 4), worth[places.terms[at]], int(begins[-1]) // (width // 4) + 8)
        held = np.concatenate([[0], np.cumsum(quarters)])
        quarter = begins // (width // 4)
        # Repeated words count each time here, so this only leaves out passages that hold too little.
        for begin in begins[held[quarter + 8] - held[np.maximum(quarter - 4, 0)] >= least].tolist():
            low, high = max(begin - width, 0), begin + 2 * width
            if worth[places.terms[low:high]][places.before[low:high] < low].sum() >= least:
                yield begin

    def passages(terms: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Places in a run of documents that may hold an item: begin, end, item."""
        known = np.concatenate([[0], np.cumsum(weights[terms])])
        latents = latent[np.pad(terms, (0, SCALES[-1]))]  # term 0 adds nothing
        places = Postings(terms, size)
        for width, own in groups.items():
            # Passages start every quarter of their width, so some passage holds most of an item.
            # What counts is how much of the item a passage holds, whatever else stands in it.
            begins = np.arange(0, max(1, len(terms) - width // 2), width // 4)
            ends = np.minimum(begins + width, len(terms))
            inside = known[ends] - known[begins]
            kept = np.flatnonzero(inside >= held_mass * mass[own].min())
            quarters = latents[:(len(begins) + 3) * (width // 4)].reshape(len(begins) + 3, width // 4, -1).sum(axis=1)
            at_once = max(1, COMPARED_AT_ONCE // len(own))
            for part in np.split(kept, range(at_once, len(kept), at_once)):
                near = sum(quarters[part + k] for k in range(4)) @ goal[own].T >= LATENT_SHARE
                near &= inside[part, None] >= held_mass * mass[own]
                for k in np.flatnonzero(near.any(axis=0)):
                    for begin in well_covered(places, begins[part[near[:, k]]], width, own[k]):
                        yield begin, begin + width, parts[own[k]][0]

    def leaks(terms: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        found: dict[tuple[int, int], tuple] = {}
        for begin, end, k in passages(terms):
            item, answer = items.words[k], items.words[k][items.answers[k]:]
            first, last = np.searchsorted(starts, [begin, min(end, len(terms)) - 1], "right") - 1
            for row in range(first, last + 1):
                text = terms[max(starts[row], begin - len(item)):min(starts[row + 1], end + len(item))]
                text = text[text > 0]
                share = aligned_share(item, text, weights)
                ended = aligned_share(answer, text, weights) if len(answer) else share
                if share >= SHARE or min(share, ended) >= SHARE_WITH_ANSWER:
                    best = (share, ended, int(max(begin - starts[row], 0)))
                    found[row, k] = max(found.get((row, k), best), best)
        for (row, k), best in sorted(found.items()):
            yield row, items.ids[k], *best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(batch.column(0)[first + row].as_py(), *leak) for first, terms, starts in runs(batch.column(1))
                    for row, *leak in leaks(terms, starts)]
            names = ["doc_id", "item_id", "share", "answer_share", "first_word"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return sequences.mapInArrow(search, schema)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item and how much of it was found."""
    return find_leaks(landed(spark, tables_dir, "documents"), landed(spark, tables_dir, "benchmark"))
