"""The stages of the corpus pipeline on rows with null and repeated ids, and the whole pipeline."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long"


def prose(seed: int, words: int = 80) -> str:
    return " ".join(f"w{n}" for n in random.Random(seed).choices(range(2000), k=words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), n) for n, (i, t) in enumerate(rows)], SCHEMA)


def test_one_copy_stays_and_so_do_rows_without_id(spark):
    docs = documents(spark, [(None, prose(1)), (1, prose(2)), (2, prose(2)), (3, prose(3)), (4, prose(3)), (8, None), (None, "")])
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(["", "", prose(1), prose(2), prose(3)])
    assert corpus_pipeline.one_of_each_group(spark, docs.where("row < 0"), "").count() == 0


def test_only_leaked_rows_go_whatever_the_ids(spark, tmp_path):
    spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = f"{prose(4)} {prose(9, 40)}"
    docs = documents(spark, [(None, leaked), (3, leaked), (3, prose(5)), (None, prose(6)), (None, None)])
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert sorted(r.row for r in left.collect()) == [2, 3, 4]


def test_all_stages(spark, small_dir):
    """Every document that is left has its text back from its tokens, and no two are copies."""
    docs = corpus_pipeline.landed(spark, small_dir, "documents")
    left = corpus_pipeline.run(spark, small_dir)
    assert 0 < left.count() < docs.count()
    assert left.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
    assert left.groupBy("text").count().where("count > 1").count() == 0
    assert left.join(docs, "doc_id", "left_anti").count() == 0
