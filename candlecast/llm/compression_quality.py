"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from well-rated texts and one from badly
rated ones.  A text that compresses better with the first resembles the good
texts; the difference, set against the text's size, is calibrated by a logistic
fit.  The compressed share itself is part of the fit, so that endless repetition,
which compresses equally well with either dictionary, is recognised too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed

SAMPLE_ROWS = 6000
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 2048
LEVEL = 3


def pieces(text: str) -> list[bytes]:
    """The whole text in pieces short enough for the dictionary to matter in each."""
    raw = text.encode()
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)] or [b""]


def dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the pieces of ``texts``; too few texts to train on serve as they are."""
    samples = [p for t in texts for p in pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """Dictionaries of the bad and the good class, and the weights of the calibration."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def measures(self, texts: list[str]) -> np.ndarray:
        """Per text the inputs of the calibration, made of its size and its two compressed sizes."""
        tools = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                          write_content_size=False, write_dict_id=False) for d in self.dictionaries]
        sizes = np.ones((len(texts), 3))
        for row, text in enumerate(texts):
            parts = pieces(text)
            sizes[row] = [*(sum(len(tool.compress(p)) for p in parts) for tool in tools), sum(map(len, parts)) + 1]
        bad, good, whole = sizes.T
        difference, share = 5 * (bad - good) / np.maximum(bad, good), 5 * good / whole
        return np.stack([np.ones(len(texts)), difference, share, share ** 2, difference * share, whole ** -0.5], axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.weights, -30, 30)))


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit on rated texts (1 good, 0 bad).  With one class only, or none, the score is that class's share."""
    rated = np.array(labels, dtype=float)
    model = QualityModel(tuple(dictionary([t for t, y in zip(texts, labels) if y == q]) for q in (0, 1)))
    if len(set(labels)) < 2:
        share = np.clip(rated.mean() if labels else 0.5, 0.01, 0.99)
        model.weights[0] = np.log(share / (1 - share))
        return model
    inputs = model.measures(texts)
    for _ in range(40):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + 1e-2 * np.eye(len(model.weights))
        model.weights = model.weights + np.linalg.solve(curve, inputs.T @ (rated - expected) - 1e-2 * model.weights)
    return model


def rated_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[int]]:
    """Texts and ratings of about ``rows`` rated documents, at most 1.5 times as many, picked by a hash of their id."""
    rated = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, rated.count()))
    picked = rated.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(share * 1_000_000))
    found = docs.select("doc_id", "text").join(F.broadcast(picked.limit(rows * 3 // 2)), "doc_id").toArrow()
    return [t or "" for t in found["text"].to_pylist()], [int(q > 0) for q in found["quality"].to_pylist()]


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, between 0 and 1; null and empty texts are scored like any other."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([t or "" for t in texts.to_pylist()]))
    return score(text)


def held_out() -> Column:
    """A third of the documents, by checksum of the id, on which the score is measured and never fitted."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(*rated_sample(docs, labels.where(~held_out())))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model fitted on the labelled documents outside the held-out third."""
    docs = landed(spark, tables_dir, "documents")
    model = fit_on_labels(docs, landed(spark, tables_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
