"""Near-duplicate documents by MinHash with tensored banding.

Table keys pair one hash group of a first collection with one of a second, so
``2 * GROUPS`` groups of ``DEPTH`` minima stand for ``GROUPS ** 2`` tables of
``2 * DEPTH`` minima each.  At a similarity of 0.8 a pair shares a key with
probability ``(1 - (1 - 0.8 ** DEPTH) ** GROUPS) ** 2``, which is 0.9996 here, and
every shared key is only a candidate: links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from candlecast.llm.components import connected_components
from candlecast.llm.storage import landed, materialize
from candlecast.llm.text_hashing import mix, shingle_sets

GROUPS, DEPTH = 12, 3
FLIPS, FACTORS = np.random.default_rng(3).integers(1, 1 << 63, (2, 2 * GROUPS * DEPTH), dtype=np.uint64)
HUB_ROUNDS = 1
CHUNK_ROWS = 2048


def hash_groups(shingles: np.ndarray) -> np.ndarray:
    """The two collections of groups, one 64-bit value per group of ``DEPTH`` minima."""
    lows = np.empty(len(FLIPS), dtype=np.uint64)
    for i, (flip, factor) in enumerate(zip(FLIPS, FACTORS)):
        lows[i] = ((shingles ^ flip) * (factor | np.uint64(1))).min()
    lows = mix(lows).reshape(2 * GROUPS, DEPTH)
    return mix(lows[:, 0] + lows[:, 1] * np.uint64(3) + lows[:, 2] * np.uint64(9) + np.arange(2 * GROUPS, dtype=np.uint64))


def shingle_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of the shingle set, and its hash groups."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                     hash_groups(s).view(np.int64).tolist() if len(s) else [])
                    for s in shingle_sets(batch.column(1), width)]
            sizes, digests, groups = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(groups, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, digest binary, groups array<long>")


def table_keys(profiles: DataFrame) -> DataFrame:
    """Rows ``(key, id)`` of the documents that can share a key with another one.

    A shared key needs a shared group in both collections, so only such groups are paired.
    """
    groups = profiles.select("id", F.posexplode("groups").alias("slot", "value"))
    shared = groups.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    sides = groups.join(shared, "value").groupBy("id").agg(
        F.collect_list(F.when(F.col("slot") < GROUPS, F.col("value"))).alias("first"),
        F.collect_list(F.when(F.col("slot") >= GROUPS, F.col("value"))).alias("second"))
    return (sides.select("id", "second", F.explode("first").alias("left"))
                 .select("id", "left", F.explode("second").alias("right"))
                 .select(F.xxhash64("left", "right").alias("key"), "id"))


@F.arrow_udf(LongType())
def common_count(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of common values of two sorted sets stored as 64-bit integers."""
    return pa.array([len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64),
                                        assume_unique=True)) for a, b in zip(left, right)], pa.int64())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sets reach the similarity, compared in whole numbers."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    sizes = (F.octet_length("sa") + F.octet_length("sb")) / 8
    return (pairs.join(left, "a").join(right, "b")
                 .select("a", "b", common_count("sa", "sb").alias("common"), sizes.cast("long").alias("total"))
                 .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between members ``(key, id, component)`` of one key that lie in different components.

    Members are dealt into chunks, and each pair of chunks is compared in a task of its own on the full sets,
    so neither a large key nor the number of its pairs meets in one place; only links leave the tasks.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    dealt = members.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), "chunks"))
    dealt = dealt.select("key", "id", "component", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    dealt = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component")

    def compare(rows: pa.Table) -> pa.Table:
        ids, components = rows["id"].to_numpy(), rows["component"].to_numpy()
        held = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        lengths = np.array([len(s) for s in held])
        values, places = np.unique(np.concatenate(held), return_inverse=True)
        starts = np.cumsum(lengths) - lengths
        names, counts = np.unique(components, return_counts=True)
        links = []
        # Every pair across components has a member outside the largest one.
        for own in np.flatnonzero(components != names[counts.argmax()]):
            marked = np.zeros(len(values), dtype=np.int64)
            marked[places[starts[own]:starts[own] + lengths[own]]] = 1
            common = np.add.reduceat(marked[places], starts)
            near = 100 * common >= percent * (lengths + lengths[own] - common)
            links += [(min(ids[own], b), max(ids[own], b)) for b in ids[near & (components != components[own])]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.join(sets, "id").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id reachable over links,
    itself included) and kept (doc_id = component_id).  Documents without words link with nothing; equal
    sets are joined before any comparison.  Rows that repeat a doc_id are all returned, a null doc_id
    links with nothing and is kept.

    Within a table key every document is first compared with the one that shares most keys with others, which
    joins most of a group of copies; only members left in different components are then compared with each other.
    """
    profiles = materialize(shingle_profiles(docs, width), "shingles")
    known = profiles.where("doc_id is not null and n_shingles > 0")
    firsts = known.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("groups").alias("groups"))
    firsts = materialize(firsts, "sets")
    keys = materialize(table_keys(firsts).distinct(), "keys")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "shingles"])

    candidates = keys.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(docs.select("doc_id", "text").join(candidates, "doc_id").dropDuplicates(["doc_id"])
                           .mapInArrow(pack, "id long, shingles binary"), "candidates")

    # A text that many others were copied from shares more keys with them than they do with each other.
    # Compared first, it joins most of its group at once.
    sizes = keys.groupBy("key").agg(F.count("*").alias("n"))
    fame = keys.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("fame"))
    keys = materialize(keys.join(fame, "id"), "ranked-keys")
    links, labels = None, keys.select("id", F.col("id").alias("component")).distinct()
    rank = F.struct("fame", -F.col("id"))
    for turn in range(HUB_ROUNDS + 1):
        named = keys.join(labels, "id") if turn else keys.withColumn("component", F.col("id"))
        if turn:
            named = named.join(hubs, ["key", "id"], "left_anti")
        open_keys = named.groupBy("key").agg(
            F.max_by("id", rank).alias("hub"), F.max_by("component", rank).alias("own"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        if turn < HUB_ROUNDS:
            open_keys = materialize(open_keys.select("key", "hub", "own"), "hubs")
            pairs = (named.join(open_keys, "key").where("component <> own")
                          .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")))
            used = open_keys.select("key", F.col("hub").alias("id"))
            hubs = used if not turn else hubs.union(used)
            found = confirmed(pairs.distinct(), sets, percent)
        else:
            found = links_across(named.join(open_keys.select("key"), "key"), sets, percent).distinct()
        found = materialize(found, "links")
        links = found if links is None else links.union(found)
        components = materialize(connected_components(links), "components")
        labels = (keys.select("id").distinct().join(components, "id", "left")
                      .select("id", F.coalesce("component", "id").alias("component")))
    sets_of = known.groupBy("digest").agg(F.min("doc_id").alias("id")).join(components, "id")
    named = profiles.join(sets_of.select("digest", "component"), "digest", "left")
    first = firsts.select("digest", F.col("id").alias("first"))
    return (named.join(first, "digest", "left")
                 .select("doc_id", "n_shingles",
                         F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0),
                                F.coalesce("component", "first")).otherwise(F.col("doc_id")).alias("component_id"))
                 .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at a similarity of 0.8."""
    return similar_documents(landed(spark, tables_dir, "documents"), width=4, percent=80)
