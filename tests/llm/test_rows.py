"""Tests for joining results back to wide rows when the results are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from sigatlas.llm import rows
from sigatlas.operators.joins import lookup
from tests.llm.corpus import row_counts


@pytest.mark.parametrize(
    "how, max_words", [("left", 1000), ("left_anti", 1000), ("left_semi", 8)]
)
def test_sparse_lookup_shuffles_only_candidate_rows(
    spark, without_broadcasts, monkeypatch, how, max_words
):
    df = spark.range(0, 5000, 1, 2).select(F.nullif("id", F.lit(7)).alias("key"), "id")
    lookup_df = spark.range(0, 5000, 100, 2).select(
        F.col("id").alias("key"), F.lit("found")
    )
    shuffled_counts = []

    def lookup_spy(candidates, *args):
        shuffled_counts.append(candidates.count())
        return lookup(candidates, *args)

    monkeypatch.setattr(rows, "lookup", lookup_spy)
    monkeypatch.setattr(rows, "MAX_BITMAP_WORDS", max_words)
    result = rows.sparse_lookup(df, lookup_df, "key", how)
    assert row_counts(result) == row_counts(df.join(lookup_df, "key", how))
    assert 50 <= sum(shuffled_counts) < (200 if max_words > 50 else 700)
