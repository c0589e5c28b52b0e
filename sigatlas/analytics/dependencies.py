"""Analyse the crate dependency graph derived from the types used in each API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.functions.declarations import members
from sigatlas.functions.paths import UNKNOWN_NAME
from sigatlas.operators import graph
from sigatlas.operators.joins import lookup
from sigatlas.operators.ordering import longest_paths, strongly_connected_components
from sigatlas.sources.staging import stage


def _get_cross_crate_references(type_decl: DataFrame) -> DataFrame:
    """Return references from one crate (`src`) to types or elements defined in another (`dst`)."""
    references = type_decl.select("src_crate", F.inline(members())).withColumnsRenamed(
        {"src_crate": "src", "crate_symbol": "dst"}
    )
    return references.filter(
        (F.col("dst") != F.col("src")) & (F.col("dst") != UNKNOWN_NAME)
    )


def _build_crate_graph(type_decl: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = stage(
        _get_cross_crate_references(type_decl).select("src", "dst").distinct()
    )
    nodes = type_decl.select(F.col("src_crate").alias("node")).union(
        edges.select("dst")
    )
    return stage(nodes.distinct()), edges


def crate_dependencies(type_decl: DataFrame) -> DataFrame:
    """Count the types each crate exposes from each dependency, and flag mutual dependencies."""
    edges = _get_cross_crate_references(type_decl).groupBy("src", "dst")
    pair_window = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"))
    return (
        edges.agg(F.count_distinct("lookup_key").alias("n_types"))
        .withColumn("is_mutual", F.count("*").over(pair_window) == 2)
        .withColumnsRenamed({"src": "src_crate", "dst": "dependency"})
    )


def transitive_dependencies(type_decl: DataFrame) -> DataFrame:
    """Return each crate's dependency depth and counts of transitive dependencies and dependents."""
    nodes, edges = _build_crate_graph(type_decl)
    out_degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("n_direct")
    )
    counts = nodes.join(out_degrees, "node", "left").join(
        graph.reach_counts(edges), "node", "left"
    )
    return (
        counts.fillna(0)
        .fillna(False)
        .select(
            F.col("node").alias("crate"),
            "n_direct",
            F.col("n_reached").alias("n_dependencies"),
            F.col("n_reaching").alias("n_dependents"),
            "max_hops",
            "in_cycle",
        )
    )


def crate_build_order(type_decl: DataFrame) -> DataFrame:
    """Compute a topological order for re-extracting all crates, dependencies first.

    Each strongly connected component forms a group, keyed by its minimum crate name. A group's
    `wave` is 0 if it has no dependencies, otherwise one more than their highest wave.
    """
    nodes, edges = _build_crate_graph(type_decl)
    components = stage(strongly_connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    grouped = nodes.join(
        lookup(components, stage(groups), "component"), "node", "left"
    ).select(
        F.col("node").alias("crate"),
        F.coalesce("group_key", "node").alias("group_key"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    crates, group_edges = stage(grouped), edges
    for endpoint in ("src", "dst"):
        group_keys = crates.select(F.col("crate").alias(endpoint), "group_key")
        group_edges = lookup(group_edges, group_keys, endpoint, like=edges).drop(
            endpoint
        )
        group_edges = group_edges.withColumnRenamed("group_key", endpoint)
    heights = longest_paths(
        stage(group_edges.filter(F.col("src") != F.col("dst")).distinct())
    )
    waves = lookup(
        crates, stage(heights.toDF("group_key", "wave")), "group_key", "left"
    )
    return waves.select(*crates.columns, "wave").fillna(0)


def crate_rank(
    type_decl: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each crate's PageRank `score`, which is high if many popular APIs depend on it."""
    nodes, edges = _build_crate_graph(type_decl)
    return graph.pagerank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "crate"
    )
