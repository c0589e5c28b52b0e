"""Order a directed graph: strongly connected components and topological levels.

Edges run from `src` to `dst`. As in `graph`, each iteration is staged and high-degree nodes are
treated as hot keys.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.graph import add_level
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import RollingCheckpoint, stage, stage_step


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, which cannot be part of a cycle."""
    internal_nodes = stage(edges.select("src").intersect(edges.select("dst")))
    for endpoint in ("src", "dst"):
        edges = lookup(edges, internal_nodes.toDF(endpoint), endpoint, "left_semi")
    return edges.select("src", "dst")


def _propagate_labels(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Run one iteration of minimum-label propagation from neighbours, with pointer jumping."""
    points_to_other = F.col("label.node") != F.col("node")
    shortcuts = labels.filter(points_to_other).select(
        "is_forward", "node", "label.node"
    )
    neighbour_labels = labels.select("is_forward", F.col("node").alias("next"), "label")
    candidates = lookup(
        steps.union(shortcuts), neighbour_labels, ["is_forward", "next"]
    ).drop("next")
    current = labels.select("is_forward", "node", "label", F.col("label").alias("held"))
    return (
        current.unionByName(candidates, allowMissingColumns=True)
        .groupBy("is_forward", "node")
        .agg(
            F.min("label").alias("label"),
            (F.min("label") < F.min("held")).alias("is_lowered"),
        )
    )


def _find_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Find, per `node`, the lowest-hash node reachable forward (`ahead`) and backward (`behind`)."""
    forward = edges.select(F.lit(True), "*")
    backward = edges.select(F.lit(False), "dst", "src")
    steps = forward.union(backward).toDF("is_forward", "node", "next")
    label = F.struct(F.xxhash64(F.lit(seed), "node").alias("lot"), "node").alias(
        "label"
    )
    directions = F.explode(F.lit([True, False])).alias("is_forward")
    labels = stage(steps.select("node").distinct()).select(directions, "node", label)
    checkpoint = RollingCheckpoint()
    while (
        not (labels := checkpoint.advance(_propagate_labels, steps, labels))
        .filter("is_lowered")
        .isEmpty()
    ):
        pass
    forward_pivot = F.max_by("label.node", "is_forward").alias("ahead")
    return labels.groupBy("node").agg(
        forward_pivot, F.min_by("label.node", "is_forward").alias("behind")
    )


def _unresolved_edges(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the edges that may lie within a component that has not been found yet."""
    unresolved = pivots.filter(F.col("ahead") != F.col("behind"))
    labelled = lookup(edges, unresolved.withColumnRenamed("node", "src"), "src")
    targets = unresolved.withColumnRenamed("node", "dst")
    same_pivot_edges = lookup(stage(labelled), targets, targets.columns, "left_semi")
    return _trim_acyclic_edges(stage(same_pivot_edges.select("src", "dst")))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle with its `component`; other nodes get their own label or no row.

    Each round hashes the nodes and propagates the minimum forward and backward. A node with the
    same pivot in both directions belongs to that pivot's component. All nodes of a component share
    both pivots, so edges between nodes with different pivots are dropped, and the remaining
    subgraphs are processed in parallel with a new seed.
    """
    checkpoint = RollingCheckpoint()
    components = edges.select("src", "dst").toDF("node", "component").limit(0)
    edges = checkpoint.advance(_trim_acyclic_edges, edges)
    for iteration in count(1):
        if edges.isEmpty():
            return components
        pivots = stage_step(_find_pivots, edges, iteration)
        resolved = pivots.filter(F.col("ahead") == F.col("behind")).select(
            "node", "ahead"
        )
        components = add_level(
            components, resolved.toDF(*components.columns), iteration
        )
        edges = checkpoint.advance(_unresolved_edges, edges, pivots)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `height` (longest path length, in edges) of each `node` with outgoing edges.

    Each iteration drops the edges into sink nodes. Raises `ValueError` if the graph has a cycle.
    """
    levels = edges.select(F.col("src").alias("node")).limit(0)
    checkpoint = RollingCheckpoint()
    n_nodes = None
    for height in count(1):
        nodes = stage(edges.select(F.col("src").alias("node")).distinct())
        n_previous, n_nodes = n_nodes, nodes.count()
        if not n_nodes:
            return levels.groupBy("node").agg(F.count("*").cast("int").alias("height"))
        if n_nodes == n_previous:
            raise ValueError("the graph has a cycle")
        levels = add_level(levels, nodes, height)
        edges = checkpoint.advance(lookup, edges, nodes.toDF("dst"), "dst", "left_semi")
