"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory.
All stages but the last preserve the input columns. The first stage drops null and empty texts, the
second removes duplicate rows, and empty input produces no batches. Every stage processes texts
without truncation and treats rows with a null id like any other row.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sigatlas.llm.credentials import redact_credentials
from sigatlas.llm.decontamination import drop_contaminated, find_overlaps
from sigatlas.llm.packing import assign_batches, split_into_sequences
from sigatlas.llm.quality import drop_low_quality, learn_quality_rules
from sigatlas.llm.simhash import drop_near_duplicates
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.tokenizer import Tokenizer
from sigatlas.session import create_session
from sigatlas.sources.staging import RollingCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that fail rules learned from `labels`."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages."""
    overlaps = find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, overlaps)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, skipping false positives, and update `n_chars`. No rows are dropped."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into token sequences and assign each a length bucket, batch and slot."""
    return assign_batches(
        split_into_sequences(docs, Tokenizer.load(), with_tokens=True)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each writing Parquet to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage_fn in STAGES:
        docs = checkpoint.advance(stage_fn, spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="a new folder for the packed sequences, as Parquet"
    )
    args = parser.parse_args()
    run(create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
