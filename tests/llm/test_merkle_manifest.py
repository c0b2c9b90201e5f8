"""The Merkle manifest against trees built in memory."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from candlecast.llm.merkle_manifest import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, path int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    fields = [*row[:4], text]
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, at):
            run = leaves[i // 3 * 3:i // 3 * 3 + 3]
            path.append((run[:i % 3], run[i % 3 + 1:]))
        leaves, at = [digest("".join(leaves[i:i + 3])) for i in range(0, len(leaves), 3)], [i // 3 for i in at]
    return leaves[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = lambda row: (row[1] is not None, (row[1] or "").encode())
    groups = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
              for _, g in groupby(sorted(rows, key=order), key=order)]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            back = leaf(row, row[5])
            for before, after in path + top:
                back = digest("".join(before) + back + "".join(after))
            proof = digest("".join("".join(a + b) for a, b in path + top))
            out.append((row[0], leaf(row, row[4]), subroot, root, proof, back, back == root))
    return out


def document(i: int | None, source: str | None, text: str | None, received: str | None = "same") -> tuple:
    return (i, source, None if source == "b" else "en", 5, text, text if received == "same" else received, "clash", 1)


CASES = {
    "one row": [document(1, "a", "x")],
    "one row a source": [document(i, f"s{i}", "x") for i in range(5)],
    "sizes around a full level": [document(100 * n + i, f"s{n}", f"t{i}") for n in (1, 2, 3, 4, 9, 10, 28) for i in range(n)],
    "one large source": [document(i, "hot" if i % 3 else f"é{i}", f"t{i}", None if i == 7 else "same") for i in range(300)],
    "nulls, long texts and repeated rows": [
        document(None, None, None), document(None, None, None), document(1, None, ""), document(1, "b", "é🙂\n", "é🙂"),
        document(1, "b", "é🙂\n", "é🙂"), document(-5, "b", None, ""), document(2, "", "x" * 100_000)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES.keys())
def test_manifest_equals_trees_in_memory(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in verified_documents(docs, "received").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_no_rows_give_no_manifest(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA), "received").count() == 0


def test_any_changed_field_fails(spark):
    rows = [document(i, "a", f"text {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.when(F.col("doc_id") == 3, "else").otherwise(F.col("text")))
    assert [r.doc_id for r in verified_documents(docs, "received").where("not verified").collect()] == [3]
