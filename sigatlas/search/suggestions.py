"""Spelling suggestions for search phrases that match no known type."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.joins import lookup, prefilter
from sigatlas.operators.ranking import top_k
from sigatlas.sources.staging import stage


def _with_normalized_text(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    normalized = F.translate(F.trim(input_col), ascii_uppercase, ascii_lowercase)
    return df.withColumn(output_col, normalized).filter(F.col(output_col) != "")


def _deletion_hashes(df: DataFrame, column: str) -> DataFrame:
    """Pair each string's hash with the hashes of its variants with at most one character deleted."""
    position = F.col("place")
    length = F.length(column)
    positions = df.select(
        column,
        F.xxhash64(column).alias(f"{column}_hash"),
        F.explode(F.sequence(F.lit(1), length + 1)).alias("place"),
    )
    # All deletions within a run of repeated characters give the same string, so keep only the last.
    is_run_end = F.substring(column, position, 1) != F.substring(
        column, position + 1, 1
    )
    deletion_hash = F.xxhash64(F.overlay(column, F.lit(""), position, 1)).alias(
        "deletion"
    )
    return positions.filter(is_run_end | (position > length)).select(
        f"{column}_hash", deletion_hash
    )


def _within_one_edit(typed_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return row pairs whose `typed` and `known` strings have an edit `distance` of 0 or 1.

    Candidates are strings that match after at most one deletion from each. This finds every
    such pair with few false positives.
    """
    lengths = known_df.select(
        F.explode(F.sequence(F.length("known") - 1, F.length("known") + 1))
    )
    measured = typed_df.withColumn("length", F.length("typed"))
    candidates = prefilter(measured, stage(lengths.toDF("length").distinct()))
    pairs = _deletion_hashes(candidates, "typed").join(
        _deletion_hashes(known_df, "known"), "deletion"
    )
    pairs = pairs.drop("deletion").distinct()
    for column, df in (("typed", typed_df), ("known", known_df)):
        pairs = pairs.join(df, F.xxhash64(column) == F.col(f"{column}_hash"))
    measured = pairs.withColumn(
        "distance", F.levenshtein("typed", "known", threshold=1)
    )
    return measured.filter(F.col("distance") >= 0)


def suggest_type_names(
    type_decl: DataFrame, requests: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` type names within one edit of each unknown phrase.

    Matching ignores ASCII case and surrounding spaces. Names are ranked by edit distance, then by
    descending number of lookup keys.
    """
    names = type_decl.groupBy(F.col("decl.symbol").alias("suggestion"))
    names = stage(names.agg(F.count_distinct("lookup_key").alias("n_keys")))
    requested = requests.select(
        F.explode(F.array("arg_phrase", "return_phrase")).alias("phrase")
    )
    unknown = requested.distinct().join(
        names, F.col("phrase") == F.col("suggestion"), "left_anti"
    )
    phrases = stage(_with_normalized_text(unknown, "phrase", "typed"))

    # Names with the same normalized form tie on distance, so only their top k can be suggested.
    order_by = [F.desc("n_keys"), "suggestion"]
    spellings = top_k(
        _with_normalized_text(names, "suggestion", "known"), ["known"], order_by, k
    ).drop("rank")
    matches = _within_one_edit(phrases.select("typed").distinct(), stage(spellings))
    top_matches = stage(top_k(matches, ["typed"], ["distance", *order_by], k))
    suggestions = lookup(phrases, top_matches, "typed")
    return suggestions.select("phrase", "rank", "suggestion", "distance", "n_keys")
