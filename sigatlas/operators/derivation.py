"""Forward chaining: find every key derivable from a set of rules, and its earliest round.

A rule derives its `head` once all its dependencies (`needs`) are satisfied: in the next round if
`takes_round` is set, and in the current round otherwise. Rules without dependencies are the seeds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.graph import add_level
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import RollingCheckpoint, stage


def _prune_pending_rules(waiting: DataFrame, gained: DataFrame) -> DataFrame:
    """Drop rules whose head was just derived, and remove satisfied dependencies from the rest."""
    remaining = lookup(waiting, gained.toDF("head"), "head", "left_anti")
    dependency_key = F.explode_outer("needs").alias("key")
    dependencies = remaining.select("rule", "head", "takes_round", dependency_key)
    satisfied = gained.withColumn("is_met", F.lit(True))
    flagged = lookup(
        dependencies, satisfied, "key", "left", like=waiting.select(dependency_key)
    )
    unsatisfied = F.collect_list(F.when(F.col("is_met").isNull(), F.col("key")))
    return flagged.groupBy("rule", "head", "takes_round").agg(
        unsatisfied.alias("needs")
    )


def forward_chain(rules: DataFrame) -> DataFrame:
    """Return each derivable `key` and the 1-based `round` in which it is first derived.

    Each iteration prunes satisfied dependencies and rules whose head is already derived. The most
    common dependencies are derived early, so they cause skew for only one iteration.
    """
    checkpoint, current_round = RollingCheckpoint(), 1
    distinct_rules = rules.select("head", "takes_round", "needs").distinct()
    pending = checkpoint.advance(
        distinct_rules.withColumn, "rule", F.monotonically_increasing_id()
    )
    derived = rules.select(
        F.col("head").alias("key"), F.lit(current_round).alias("round")
    ).limit(0)
    for iteration in count(1):
        ready = pending.filter(F.size("needs") == 0)
        (takes_round,) = ready.agg(F.min("takes_round")).first()
        if takes_round is None:
            return derived
        current_round += takes_round
        heads = ready.filter(F.col("takes_round") == takes_round).select("head")
        new_keys = stage(heads.toDF("key").distinct())
        derived = add_level(
            derived, new_keys.withColumn("round", F.lit(current_round)), iteration
        )
        pending = checkpoint.advance(_prune_pending_rules, pending, new_keys)
