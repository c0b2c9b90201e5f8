"""Merkle manifest of a document table: one root for all rows, and a proof per row that leads to it.

The rows of a source form a tree of their own, and the trees' roots form the top tree, so a
source can be checked alone.  Every three consecutive nodes make one node of the next level.
Proofs are found by pointer jumping: each node knows its siblings and its parent, and every
self-join appends the siblings that the node it points at knows and doubles the distance,
until all leaves point at the root.  A chain of ``h`` levels takes ``log2(h)`` joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlecast.llm.storage import materialize

FAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "struct<tree: bigint, level: int, place: bigint>"
PATH = "array<struct<before: binary, after: binary>>"


def hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its text; ``-`` where it is null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return hashed(F.concat(*map(framed, fields)))


def joined(nodes: Column) -> Column:
    """The digests of an array of nodes as one binary."""
    return F.aggregate(nodes, F.lit(b""), lambda all_, n: F.concat(all_, n["digest"]))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number per ``group``, ascending with it), ``place`` in the group and ``size`` of the group.

    Rows are dealt out by ranges and counted per range, so a group may fill any number of tasks.
    """
    spread = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("at", F.monotonically_increasing_id()), "sorted")
    pieces = spread.groupBy(F.col(group).alias("of"), F.shiftright("at", 33).alias("range")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("of", "range", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("shift"),
                           F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    return spread.join(pieces, F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("range"))).select(
        *rows.columns, "tree", (F.col("at") - F.col("shift")).alias("place"), "size")


def grown(nodes: DataFrame, height: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Build the trees over ``nodes`` level by level: their roots, each level's links to its parents, and the new height.

    Nodes hold ``tree, place, size, node, digest, leaf``; ``height`` is that of the lowest level.
    """
    roots, links = [], []
    while True:
        roots.append(nodes.where("size = 1"))
        below = nodes.where("size > 1")
        if below.isEmpty():
            return reduce(DataFrame.union, roots), links, height
        runs = materialize(
            below.groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("place"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "node", "digest", "leaf"))).alias("run"))
            .withColumn("up", F.struct("tree", F.lit(height + 1).alias("level"), "place").cast(NODE)), f"level-{height}")
        links.append(runs.select("up", "run", F.posexplode("run").alias("i", "own")).select(
            "own.node", "up", F.lit(height).alias("height"), "own.leaf",
            F.array(F.struct(joined(F.slice("run", F.lit(1), F.col("i"))).alias("before"),
                             joined(F.slice("run", F.col("i") + 2, F.lit(FAN))).alias("after"))).cast(PATH).alias("path")))
        nodes = runs.select("tree", "place", F.ceil(F.col("size") / FAN).alias("size"), F.col("up").alias("node"),
                            hashed(as_text(joined(F.col("run")))).alias("digest"),
                            F.lit(None).cast(below.schema["leaf"].dataType).alias("leaf"))
        height += 1


def paths_to_root(links: DataFrame, height: int) -> DataFrame:
    """``leaf`` and ``path`` (the siblings on every level up to the root) of all leaves.

    A node that lies ``step`` links above a leaf has at least that height.  Many leaves share it, but then such
    nodes are few: below a node of height 8 lie 6,561 leaves, and nodes of height 16 are one in 40 million.
    """
    step = 1
    while step < height:
        above = links.where(F.col("height") >= step).select(
            F.col("node").alias("at"), F.col("up").alias("further"), F.col("path").alias("rest"))
        links = materialize(
            links.where(F.col("leaf").isNotNull() | (F.col("height") >= 2 * step))
            .join(above, F.col("up") == F.col("at"), "left")
            .select("node", F.coalesce("further", "up").alias("up"), "height", "leaf",
                    F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")),
            f"paths-{step}")
        step *= 2
    return links.where(F.col("leaf").isNotNull()).select("leaf", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda below, run: hashed(
        F.concat(as_text(run["before"]), as_text(below), as_text(run["after"]))))


def merkle_paths(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with the digest of their group's tree (``subroot``), that of all (``root``) and their ``path`` to it.

    ``rows`` has its own ``digest``.  The leaves of a group ascend by ``order``, then digest; groups ascend too, null
    first.  Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    placed = numbered(rows, group, [*order, "digest"])
    leaf = F.struct("tree", *rows.columns)
    node = F.struct("tree", F.lit(0).alias("level"), "place").cast(NODE)
    trees, links, height = grown(placed.select("tree", "place", "size", node.alias("node"), "digest", leaf.alias("leaf")), 0)
    subroots = materialize(trees.select(F.col("tree").alias("below"), "node", "digest", "leaf", F.lit(-1).alias("all")), "trees")
    top, more, height = grown(numbered(subroots, "all", ["below"]).withColumn("tree", F.lit(-1).cast("long")).select(
        "tree", "place", "size", "node", "digest", "leaf"), height)
    root = materialize(top.select("digest", "leaf"), "root")
    alone = root.where(F.col("leaf").isNotNull()).select("leaf", F.array().cast(PATH).alias("path"))
    paths = paths_to_root(reduce(DataFrame.union, links + more), height).union(alone) if links + more else alone
    whole = root.first()
    return paths.join(subroots.select("below", F.col("digest").alias("subroot")), F.col("leaf.tree") == F.col("below")).select(
        *[F.col("leaf")[c].alias(c) for c in rows.columns], "subroot",
        F.lit(bytes(whole.digest) if whole else None).cast("binary").alias("root"), "path")


def verified_documents(docs: DataFrame, received: str) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in the column ``received`` against it.

    One row per document: doc_id, its ``leaf``, ``subroot`` (its source's) and ``root``, ``proof_sha256`` (digest of the
    proof), ``folded_root`` (what the received text and the proof give) and ``verified``.  Digests are hexadecimal.
    Any field may be null; other columns are not read.
    """
    def digest(text: str) -> Column:
        return row_digest([F.col(text if f == "text" else f) for f in FIELDS])

    rows = docs.select("source", "doc_id", digest("text").alias("digest"), digest(received).alias("arrived"))
    found = merkle_paths(rows, "source", ["doc_id"]).withColumn("back", folded(F.col("arrived"), F.col("path")))
    siblings = F.transform("path", lambda run: as_text(F.concat(run["before"], run["after"])))
    return found.select(
        "doc_id", as_text(F.col("digest")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"),
        as_text(F.col("root")).alias("root"), F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        as_text(F.col("back")).alias("folded_root"), (F.col("back") == F.col("root")).alias("verified"))
