"""Cluster crates into topics by the words in their function names."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.text import split_function_name
from sigatlas.learning.features import hash_features

_CRATES_PER_PARTITION = 100_000
# Over-cluster: with only k centroids, k-means often splits one topic and merges two others.
_CENTROIDS_PER_TOPIC = 3


def cluster_crates(
    functions: DataFrame, k: int = 12, n_dimensions: int = 1 << 15
) -> DataFrame:
    """Assign each crate a k-means `cluster` using the L2-normalized vector of its distinct words.

    Words are mapped to `n_dimensions` features by signed feature hashing. Collisions cancel out
    on average, so distances are preserved regardless of vocabulary size.
    """
    words = functions.select(
        "src_crate", F.explode(split_function_name("proto")).alias("word")
    ).distinct()
    word_tokens = words.select(
        "src_crate", F.array("word").alias("tokens"), F.lit(1).alias("n_words")
    )
    sign = F.when(F.xxhash64("token") < 0, -1.0).otherwise(1.0)
    crates = hash_features(
        word_tokens, "src_crate", n_dimensions, F.sum(sign), n_words=F.sum
    )
    crates = crates.withColumn("n_words", F.col("n_words").cast("int"))
    n_crates = crates.count()
    if n_crates == 0:
        return crates.select("src_crate", "n_words", F.lit(0).alias("cluster"))

    # K-means initialization samples by position, so partitioning and order must be deterministic.
    partitioned = crates.repartition(n_crates // _CRATES_PER_PARTITION + 8, "src_crate")
    normalizer = Normalizer(inputCol="features", outputCol="vector")
    vectors = normalizer.transform(partitioned.sortWithinPartitions("src_crate"))
    k_means = KMeans(
        k=k * _CENTROIDS_PER_TOPIC, seed=1, solver="row", featuresCol="vector"
    )
    model = k_means.fit(vectors)
    topic_ids = _merge_centroids(
        np.array(model.clusterCenters()), model.summary.clusterSizes, k
    )
    cluster = F.lit(topic_ids)[F.col("prediction")].alias("cluster")
    return model.transform(vectors).select("src_crate", "n_words", cluster)


def _merge_centroids(centroids: np.ndarray, sizes: list[int], k: int) -> list[int]:
    """Merge centroids by Ward linkage until `k` topics remain; return each centroid's topic id."""
    cluster_sums = centroids * np.array(sizes[: len(centroids)])[:, None]
    gram_matrix = cluster_sums @ cluster_sums.T

    def explained_sum_sq(group: list[int]) -> float:
        return gram_matrix[np.ix_(group, group)].sum() / max(
            sum(sizes[i] for i in group), 1
        )

    def merge_cost(pair: tuple[list[int], list[int]]) -> float:
        return round(
            explained_sum_sq(pair[0])
            + explained_sum_sq(pair[1])
            - explained_sum_sq(pair[0] + pair[1]),
            9,
        )

    groups = [[i] for i in range(len(centroids))]
    while len(groups) > k:
        target_group, source_group = min(combinations(groups, 2), key=merge_cost)
        groups.remove(source_group)
        target_group += source_group
    topic_by_centroid = {i: topic for topic, group in enumerate(groups) for i in group}
    return [topic_by_centroid[i] for i in range(len(centroids))]
