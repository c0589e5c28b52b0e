"""Deprecation reports: affected functions, version timelines and suggested replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.functions.text import fingerprint
from sigatlas.functions.versions import version_order
from sigatlas.operators.joins import lookup
from sigatlas.operators.ranking import first_per_key, top_k
from sigatlas.operators.records import non_null_slots
from sigatlas.operators.types import keys_using
from sigatlas.sources.staging import stage

_SIGNATURE_KEY_COLUMNS = ["src_crate", "proto_qual"]


def deprecated_type_exposure(functions: DataFrame, type_decl: DataFrame) -> DataFrame:
    """Find active functions that take or return a deprecated type, directly or as an element."""
    deprecated = (
        type_decl.filter(F.col("decl.deprecated").isNotNull())
        .groupBy(F.col("lookup_key").alias("used_key"))
        .agg(F.min("decl.deprecated").alias("since"))
    )
    active = functions.filter(F.col("deprecated").isNull())
    slots = non_null_slots(active, *_SIGNATURE_KEY_COLUMNS, kinds=("arg", "return"))
    return (
        lookup(slots, keys_using(deprecated, type_decl), "lookup_key")
        .groupBy(
            *_SIGNATURE_KEY_COLUMNS, F.col("used_key").alias("lookup_key"), "since"
        )
        .agg(
            F.bool_or(F.col("kind") == "arg").alias("as_argument"),
            F.bool_or(F.col("kind") == "return").alias("as_return"),
        )
    )


def deprecation_timeline(functions: DataFrame) -> DataFrame:
    """Count newly deprecated signatures per crate and version, with a running total."""
    since = F.col("deprecated")
    version = F.min(F.when(since.isNotNull(), version_order(since))).alias("version")
    per_version = (
        functions.groupBy(*_SIGNATURE_KEY_COLUMNS)
        .agg(version)
        .groupBy("src_crate", "version")
        .agg(F.count("*").alias("n_signatures"))
    )
    # Window partitions stay small: one row per version, regardless of the signature count.
    crate_window = Window.partitionBy("src_crate")
    running_total = F.sum("n_signatures").over(
        crate_window.orderBy(F.asc_nulls_last("version"))
    )
    timeline = per_version.select(
        "src_crate",
        "version.since",
        "n_signatures",
        running_total.alias("n_cumulative"),
        (running_total / F.sum("n_signatures").over(crate_window)).alias(
            "cumulative_share"
        ),
    )
    return timeline.filter(F.col("since").isNotNull())


def deprecated_replacements(functions: DataFrame) -> DataFrame:
    """Find non-deprecated replacement candidates for each deprecated signature.

    A candidate has a different name and the same *shape*: crate, owner, argument and return types.
    The `replacement` is the candidate with the longest common name prefix. Generated crates have
    thousands of functions per shape, so both the count and the replacement avoid an all-pairs join.
    """
    shape = fingerprint("src_crate", "owner_key", "return_key", "arg_keys").alias(
        "shape"
    )
    with_owner = functions.filter(F.col("owner_key").isNotNull())
    deprecated = stage(
        with_owner.filter(F.col("deprecated").isNotNull())
        .groupBy(*_SIGNATURE_KEY_COLUMNS, shape, "proto")
        .agg(F.min("deprecated").alias("since"))
    )
    active = with_owner.filter(F.col("deprecated").isNull()).select(
        shape, F.col("proto").alias("name")
    )
    deprecated_shapes = deprecated.select("shape").distinct()
    active = stage(lookup(active, deprecated_shapes, "shape", "left_semi").distinct())
    return (
        deprecated.groupBy(*_SIGNATURE_KEY_COLUMNS)
        .agg(F.min("since").alias("since"))
        .join(_count_candidates(deprecated, active), _SIGNATURE_KEY_COLUMNS, "left")
        .join(_find_closest_names(deprecated, active), _SIGNATURE_KEY_COLUMNS, "left")
        .fillna({"n_candidates": 0})
    )


def _count_candidates(deprecated: DataFrame, active: DataFrame) -> DataFrame:
    """Count the distinct replacement candidates for each signature.

    The largest shape is counted by its size, and only the other shapes' extra candidates are
    enumerated. A signature has multiple shapes only when its records conflict.
    """
    name_matches = active.select(
        "shape", F.col("name").alias("proto"), F.lit(1).alias("n_namesakes")
    )
    shape_counts = stage(
        lookup(deprecated, active.groupBy("shape").count(), "shape")
        .join(name_matches, ["shape", "proto"], "left")
        .fillna({"n_namesakes": 0})
        .select(
            *_SIGNATURE_KEY_COLUMNS,
            "shape",
            "proto",
            (F.col("count") - F.col("n_namesakes")).alias("n"),
        )
    )
    main_shapes = first_per_key(
        shape_counts, _SIGNATURE_KEY_COLUMNS, [-F.col("n"), "shape", "proto"]
    ).withColumnsRenamed({"shape": "main_shape", "proto": "main_proto"})
    is_main = (F.col("shape") == F.col("main_shape")) & (
        F.col("proto") == F.col("main_proto")
    )
    other_shapes = stage(
        shape_counts.join(main_shapes.drop("n"), _SIGNATURE_KEY_COLUMNS).filter(
            ~is_main
        )
    )
    in_main_shape = active.toDF("main_shape", "name").withColumn("hit", F.lit(True))
    extra_counts = (
        lookup(active, other_shapes, "shape")
        .join(in_main_shape, ["main_shape", "name"], "left")
        .filter(F.col("name") != F.col("proto"))
        .filter(F.col("hit").isNull() | (F.col("name") == F.col("main_proto")))
        .groupBy(*_SIGNATURE_KEY_COLUMNS)
        .agg(F.count_distinct("name").alias("n"))
    )
    partial_counts = main_shapes.select(*extra_counts.columns).union(extra_counts)
    return partial_counts.groupBy(*_SIGNATURE_KEY_COLUMNS).agg(
        F.sum("n").alias("n_candidates")
    )


def _find_closest_names(deprecated: DataFrame, active: DataFrame) -> DataFrame:
    """Find the longest prefix match, keeping two names per prefix as one may be a self-match."""

    def explode_prefixes(df: DataFrame, name_col: str) -> DataFrame:
        lengths = df.withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.length(name_col)))
        )
        return lengths.withColumn("prefix", F.left(name_col, "length"))

    top_names = top_k(
        explode_prefixes(active, "name"), ["shape", "prefix"], ["name"], 2
    )
    candidates = lookup(
        explode_prefixes(deprecated, "proto"),
        stage(top_names.select("shape", "prefix", "name")),
        ["shape", "prefix"],
    )
    return (
        candidates.filter(F.col("name") != F.col("proto"))
        .groupBy(*_SIGNATURE_KEY_COLUMNS)
        .agg(F.min_by("name", F.struct(-F.col("length"), "name")).alias("replacement"))
    )
