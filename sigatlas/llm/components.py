"""Connected components of a graph with integer node IDs, using iterative graph contraction.

In each round, a task receives all links for a subset of nodes, finds the local components, and
labels each of its nodes with a random member of its component. This eliminates at least a constant
fraction of the nodes regardless of topology, and all of them once the links fit in a single task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

LINKS_PER_TASK = 1_000_000


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node ID in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def to_undirected_links(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate links regardless of direction."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return links.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _contract_graph(
    links: DataFrame, n_tasks: int, links_per_task: int, seed: int
) -> DataFrame:
    """Run one contraction round, giving each `node` a connected node's ID as its `component`."""
    hash_multiplier = np.random.default_rng(seed).integers(1 << 62) * 2 + 1

    def label_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["src"].to_numpy(), partition["dst"].to_numpy()]
        )
        # All tasks use the same node ordering, so they tend to choose the same labels.
        _, first_indices, ranks = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        src, dst = np.split(ranks, 2)
        nodes = endpoints[first_indices]
        unique_src = np.unique(src)
        labels = nodes[label_local_components(len(nodes), src, dst)[unique_src]]
        return pa.table(
            {
                "node": nodes[unique_src],
                "component": labels,
                "rank": labels * hash_multiplier,
            }
        )

    bidirectional = links.union(links.select("dst", "src"))
    # A hub has over a quarter of a task's links, so there are at most four per task to broadcast.
    n_salts = F.ceil(4 * F.count("*") / links_per_task).alias("shares")
    hubs = F.broadcast(
        bidirectional.groupBy("src").agg(n_salts).filter(F.col("shares") > 1)
    )
    salted_hash = F.xxhash64(
        F.lit(seed), "src", F.pmod(F.xxhash64("dst"), F.col("shares"))
    )
    partitioned = bidirectional.join(hubs, "src", "left").withColumn(
        "part", F.pmod(salted_hash, F.lit(n_tasks))
    )
    local_labels = partitioned.groupBy("part").applyInArrow(
        label_partition, "node long, component long, rank long"
    )
    return stage(
        local_labels.groupBy("node").agg(
            F.min_by("component", "rank").alias("component")
        )
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a `component` label for each `node` in the (`src`, `dst`) edge list.

    Each task processes about `links_per_task` links. High-degree nodes are salted across tasks.
    """
    links = stage(links.select("src", "dst"))
    labels_by_round: list[DataFrame] = []
    while True:
        n_tasks = max(1, math.ceil(2 * links.count() / links_per_task))
        labels_by_round.append(
            _contract_graph(links, n_tasks, links_per_task, seed=len(labels_by_round))
        )
        if n_tasks == 1:
            break
        relabeled = links
        for endpoint in ("src", "dst"):
            relabeled = lookup(
                relabeled,
                labels_by_round[-1].withColumnRenamed("node", endpoint),
                endpoint,
                like=links,
            )
            relabeled = relabeled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        links = stage(to_undirected_links(relabeled))

    def propagate_labels(
        later_labels: DataFrame, earlier_labels: DataFrame
    ) -> DataFrame:
        joined = lookup(
            earlier_labels, later_labels.toDF("component", "final"), "component", "left"
        )
        return stage(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )

    return reduce(propagate_labels, reversed(labels_by_round))
