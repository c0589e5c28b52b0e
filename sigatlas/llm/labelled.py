"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.sources.staging import stage

_N_HASH_BUCKETS = 1 << 40
# Caps the broadcast bitmap of labelled ids; more labels only raise its false positive rate.
_FILTER_WORDS = 1 << 18


def get_valid_labels(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return `doc_id` and a boolean `label` for documents labelled 0 or 1, dropping conflicts."""
    int_labels = labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
    consistent_labels = (
        int_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"))
        .filter(F.col("least") == F.col("most"))
        .select("doc_id", (F.col("most") == 1).alias("label"))
    )
    return stage(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all labelled documents, plus a few false positives.

    Uses a broadcast bitmap (a single-hash Bloom filter) to avoid shuffling document text.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_FILTER_WORDS)).alias("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(labels.groupBy(word_index).agg(F.bit_or(mask).alias("bits")))
    candidates = docs.select("doc_id", "text", word_index).join(bitmap, "word")
    return candidates.filter(F.col("bits").bitwiseAND(mask) != 0).select(
        "doc_id", "text"
    )


def draw(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by `lot`, a hash bucket of `doc_id`."""
    # Prefilter on a generous hash threshold so that each task does not emit `max_rows` candidates.
    fraction = min(1.0, (2 * max_rows + 100) / max(labels.count(), 1))
    bucketed = labels.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(_N_HASH_BUCKETS))
    )
    return (
        bucketed.filter(F.col("lot") < int(fraction * _N_HASH_BUCKETS))
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
