"""Read corpus tables stored as `<corpus_dir>/<name>.parquet` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages`, `labels` or `benchmark` table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
