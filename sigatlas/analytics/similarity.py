"""Find forks and near-duplicate crates without an all-pairs comparison.

This is an exact set similarity join with prefix filtering. Each crate's function names are ordered
by ascending frequency. Two crates that share most of their names must have overlapping prefixes,
so only the prefixes are joined, and names common to all crates never generate candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

# Number of hash buckets used to break ties between equally frequent names.
_TIE_BUCKETS = 64
# Prefixes are extended to contain this many shared names, which prunes coincidental matches.
_MIN_PREFIX_OVERLAP = 2
_ROUNDING_TOLERANCE = 1e-6


def similar_crates(
    functions: DataFrame, threshold: float = 0.7, min_names: int = 20
) -> DataFrame:
    """Find crate pairs whose function names have a Jaccard similarity of at least `threshold`."""
    names = stage(functions.select("src_crate", "proto").distinct())
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "proto")).alias(seed)
        for seed in ("low", "high")
    )
    crates = names.groupBy("src_crate").agg(F.count("*").alias("size"), *digests)
    crates = stage(crates.filter(F.col("size") >= min_names))

    # Compare crates with identical name sets once, using the minimum crate name as representative.
    set_key = ["size", "low", "high"]
    representatives = stage(
        crates.groupBy(*set_key).agg(F.min("src_crate").alias("model"))
    )
    members = stage(
        lookup(crates, representatives, set_key).select("model", "src_crate")
    )
    sets = lookup(
        names.toDF("model", "proto"), representatives.select("model", "size"), "model"
    )
    min_prefix_overlap = max(1, min(_MIN_PREFIX_OVERLAP, int(threshold * min_names)))
    pairs = _find_similar_sets(sets, threshold, min_prefix_overlap).union(
        representatives.select("model", "model", "size", F.lit(1.0))
    )

    for side in ("larger", "smaller"):
        pairs = lookup(stage(pairs), members.toDF(side, f"{side}_crate"), side)
    first = F.col("larger_crate")
    second = F.col("smaller_crate")
    return pairs.filter(
        (F.col("larger") != F.col("smaller")) | (first < second)
    ).select(
        F.least(first, second).alias("crate_a"),
        F.greatest(first, second).alias("crate_b"),
        "n_shared",
        "similarity",
    )


def _rank_shared_names(sets: DataFrame) -> DataFrame:
    """Return names shared by multiple crates, with the count of names ranked `before` each one.

    Positions within a crate come from a rank histogram, to avoid sorting a large crate in one task.
    """
    frequencies = stage(sets.groupBy("proto").count().filter(F.col("count") > 1))
    rank = F.col("count") * _TIE_BUCKETS + F.pmod(F.hash("proto"), F.lit(_TIE_BUCKETS))
    ranked = lookup(sets, frequencies, "proto").select(
        "model", "size", "proto", rank.alias("rank")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("model").orderBy(F.desc("rank"))
    )
    positions = (
        ranked.groupBy("model", "size", "rank")
        .count()
        .select("model", "rank", (F.col("size") - suffix_size).alias("before"))
    )
    return stage(
        ranked.join(positions, ["model", "rank"]).select(
            "proto", "model", "size", "before"
        )
    )


def _find_similar_sets(
    sets: DataFrame, threshold: float, min_prefix_overlap: int
) -> DataFrame:
    names = _rank_shared_names(sets)

    def in_prefix(side: str, min_overlap: Column) -> Column:
        max_unmatched = F.col(f"{side}_size") - F.ceil(
            min_overlap - _ROUNDING_TOLERANCE
        )
        return F.col(f"{side}_before") < max_unmatched + min_prefix_overlap

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        renamed = names.toDF("proto", side, f"{side}_size", f"{side}_before")
        return renamed.filter(
            in_prefix(side, F.col(f"{side}_size") * min_overlap_ratio)
        )

    def sort_key(side: str) -> Column:
        return F.struct(F.col(f"{side}_size").alias("size"), F.col(side).alias("model"))

    ratio = threshold / (1 + threshold)
    total_size = F.col("larger_size") + F.col("smaller_size")
    candidates = stage(
        lookup(
            select_prefix("larger", threshold),
            select_prefix("smaller", 2 * ratio),
            "proto",
        )
        .filter(sort_key("smaller") < sort_key("larger"))
        .filter(
            in_prefix("larger", total_size * ratio)
            & in_prefix("smaller", total_size * ratio)
        )
        .groupBy("larger", "smaller", total_size.alias("both_sizes"))
        .count()
        .filter(F.col("count") >= min_prefix_overlap)
    )

    members = names.select("model", "proto")
    n_shared = F.count("*")
    return (
        lookup(members.toDF("smaller", "proto"), candidates, "smaller")
        .join(members.toDF("larger", "proto"), ["larger", "proto"], "left_semi")
        .groupBy("larger", "smaller")
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.max("both_sizes") - n_shared)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
