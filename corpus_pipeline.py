"""Clean a document corpus in five stages: quality, near-duplicates, benchmark leaks, secrets, token round trip.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet
before the next stage reads it.  All but the last return the columns of ``documents``.
Null and empty texts pass every filter but the quality score, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.benchmark_leaks import find_leaks
from candlecast.llm.compression_quality import fit_on_labels, quality_score
from candlecast.llm.near_duplicates import similar_documents
from candlecast.llm.piece_encoding import round_trip
from candlecast.llm.secret_scan import example_findings, redact_secrets, train_forest
from candlecast.llm.storage import landed, materialize, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rates below 0.5."""
    model = fit_on_labels(landed(spark, tables_dir, "documents"), landed(spark, tables_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group.  Documents are told apart by id; those without one stay."""
    copies = similar_documents(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a close paraphrase of it, whatever their ids."""
    text_key = F.xxhash64("text")  # equal texts are judged alike
    leaks = find_leaks(docs.select(text_key.alias("doc_id"), "text"), landed(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("leaked_text")), text_key == F.col("leaked_text"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; the documents stay."""
    return redact_secrets(docs, train_forest(spark, example_findings())).withColumn("n_chars", F.length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, and the text decoded from them."""
    coded = docs.withColumn("coded", round_trip(F.col("text"), tokenizer_file("piece_bpe_32k.model")))
    return coded.select("doc_id", "lang", "source", "coded.token_ids", F.col("coded.decoded").alias("text"),
                        F.size("coded.token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
