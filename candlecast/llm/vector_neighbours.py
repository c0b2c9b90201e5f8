"""Near-duplicate vectors by an exact range join in a metric space.

Angles between vectors obey the triangle inequality.  Every vector belongs to the
cell of its nearest pivot; it also visits another cell only if a member of that
cell could lie within the search angle.  Cells are cut into chunks of bounded
size, and every pair of chunks is compared on its own with one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.components import connected_components
from candlecast.llm.storage import landed, materialize

CHUNK_ROWS = 8192
MOST_PIVOTS = 256
SLACK = 1e-7  # of an angle, for rounding


def unit_rows(column: pa.Array, dtype: str) -> np.ndarray:
    """Vectors stored as bytes, as rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def local_links(home: np.ndarray, guest: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and component roots of the rows of ``home`` and ``guest``, compared with each other.

    Without ``guest`` the rows of ``home`` are compared among themselves.
    """
    other, shift = (home, 0) if guest is None else (guest, len(home))
    size = len(home) if guest is None else len(home) + len(guest)
    counts, parent = np.zeros(size, np.int64), np.arange(size)

    def roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := parent[nodes], nodes):
            nodes = up
        return nodes

    for first in range(0, len(home), 1024):
        near = home[first:first + 1024] @ other.T >= cosine
        if guest is None:
            near[np.arange(len(near)), np.arange(first, first + len(near))] = False
        found = near.sum(axis=1)
        counts[first:first + len(near)] += found
        if guest is not None:
            counts[shift:] += near.sum(axis=0)
        for i in np.flatnonzero(found):
            joined = np.unique(roots(np.append(np.flatnonzero(near[i]) + shift, first + i)))
            parent[joined] = joined[0]
    return counts, roots(np.arange(size))


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine similarity is ``cosine`` or more.

    Returns one row per vec_id: n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (vec_id = component_id).  Vectors that are null or zero, hold null
    or non-finite numbers, or differ in length from most others link with nothing.  Of rows that repeat a
    vec_id the smallest vector counts; a null vec_id gives one row without links.
    """
    rows = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    dtype = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    usable = rows.where("vec_id is not null and exists(embedding, x -> x <> 0) and "
                        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size("embedding") == (common.n if common else 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, dtype).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    packed = materialize(usable.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    wanted = min(MOST_PIVOTS, math.ceil((common["count"] if common else 1) / CHUNK_ROWS))
    sample = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow()["vector"].combine_chunks()
    pivots = np.unique(unit_rows(sample, dtype), axis=0) if len(sample) else np.zeros((1, 1))
    reach = math.acos(cosine) + SLACK

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = np.arccos(np.clip(unit_rows(batch.column(1), dtype) @ pivots.T, -1, 1))
                own = angles.argmin(axis=1)
                nearest = angles[np.arange(len(own)), own]
                # Nearer to pivot j than to its own pivot is impossible for a member of another cell, so a vector
                # within reach of cell j lies at most twice the reach farther from j than from its own pivot.
                visits = [np.flatnonzero(a[:o] <= a[o] + 2 * reach).tolist() for a, o in zip(angles, own)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own, pa.int32()), pa.array(nearest), pa.array(visits, pa.list_(pa.int32()))],
                    ["vec_id", "vector", "cell", "angle", "visits"])

    placed = materialize(packed.mapInArrow(
        assign, "vec_id long, vector binary, cell int, angle double, visits array<int>"), "cells")
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).collect()}
    chunks = {c: math.ceil(r.n / CHUNK_ROWS) for c, r in cells.items()}
    apart = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
    pairs = [(a, i, b, j) for a in cells for b in cells if a <= b and
             apart[a, b] <= cells[a].radius + cells[b].radius + reach
             for i in range(chunks[a]) for j in range(i if a == b else 0, chunks[b])]
    spark = vectors.sparkSession
    plan = spark.createDataFrame(pairs, "home int, home_chunk int, guest int, guest_chunk int")
    chunk_of = F.create_map(*[F.lit(x) for c in chunks.items() for x in c]) if chunks else F.create_map(F.lit(0), F.lit(1))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunk_of[F.col("cell")]).cast("int"))
    homes = placed.join(plan, (F.col("cell") == F.col("home")) & (F.col("chunk") == F.col("home_chunk")))
    guests = placed.join(plan, (F.col("cell") == F.col("guest")) & (F.col("chunk") == F.col("guest_chunk")))
    guests = guests.where("(home = guest and home_chunk < guest_chunk) or array_contains(visits, home)")
    side = ["home", "home_chunk", "guest", "guest_chunk", "vec_id", "vector"]
    both = homes.select(*side, F.lit(True).alias("at_home")).union(guests.select(*side, F.lit(False).alias("at_home")))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        at_home = rows["at_home"].to_numpy()
        order = np.argsort(~at_home, kind="stable")
        ids = rows["vec_id"].to_numpy()[order]
        units = unit_rows(rows["vector"].combine_chunks(), dtype)[order]
        n, same = int(at_home.sum()), rows["home"][0] == rows["guest"][0] and rows["home_chunk"][0] == rows["guest_chunk"][0]
        counts, roots = local_links(units[:n], None if same else units[n:], cosine)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, ids)
        linked = counts > 0
        return pa.table({"vec_id": ids[linked], "n_links": counts[linked], "root": smallest[roots][linked]})

    found = materialize(both.groupBy(*side[:4]).applyInArrow(compare, "vec_id long, n_links long, root long"), "near")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (rows.select("vec_id").join(counts, "vec_id", "left")
                .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine similarity of 0.9, whatever their labels."""
    return similar_vectors(landed(spark, tables_dir, "embeddings"))
