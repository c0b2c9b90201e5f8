"""Intermediate tables in the shared checkpoint folder, and small model files read by Spark's driver."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlecast.session import work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a later loss of an executor re-reads files instead of recomputing the job.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file (under 2 MB), which travel to the tasks inside the function's closure."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
