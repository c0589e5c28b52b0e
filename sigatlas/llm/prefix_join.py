"""A sort-merge range join of keys to all their matching prefixes.

In byte order, the keys with a given prefix form one interval, and any two such intervals are
nested or disjoint. A sweep line over the sorted keys and interval endpoints can therefore keep the
open intervals on a stack, from which each key reads its matches. The sweep is split into balanced
range partitions that run in parallel; each starts with the intervals open at its lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.sources.staging import stage

_SAMPLES_PER_RANGE = 32
_MIN_TIEBREAKER = -(1 << 63)
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def _build_sort_key(key: Column, tiebreaker: Column) -> Column:
    return F.struct(key.cast("binary").alias("key"), tiebreaker.alias("tie"))


def _compute_range_boundaries(sort_keys: DataFrame) -> list[str]:
    """Sample the sort keys and return JSON boundaries for one range per shuffle partition."""
    n_ranges = int(sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(sort_keys.count(), 1))
    sample = sorted(
        sort_keys.sample(fraction, seed=0).select("place", F.to_json("place")).collect()
    )
    return [
        sample[len(sample) * i // n_ranges][1] for i in range(1, n_ranges) if sample
    ]


def _get_range_index(sort_key_col: str, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to the sort key, using binary search."""
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), "array<struct<key:binary,tie:bigint>>"
    )
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(boundary_array, index + step - 1) <= F.col(sort_key_col), step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def join_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` array of every `prefix` that `key` starts with, shortest first.

    Rows with the same key may be split across ranges, so hot keys do not cause skew. `df` must
    have distinct rows. It is scanned three times and should be cheap to read.
    """
    prefix = F.col("prefix").cast("binary")
    intervals = stage(prefixes.select("prefix").distinct()).select(
        "prefix",
        _build_sort_key(prefix, F.lit(_MIN_TIEBREAKER)).alias("opens"),
        _build_sort_key(
            F.concat(prefix, F.lit(_MAX_KEY_SENTINEL)), F.lit(_MIN_TIEBREAKER)
        ).alias("closes"),
    )
    points = df.select(
        F.struct("*").alias("row"), _build_sort_key(key, F.xxhash64("*")).alias("place")
    )
    boundaries = _compute_range_boundaries(
        points.select("place").union(intervals.select("opens"))
    )

    range_index = F.explode(
        F.sequence(
            _get_range_index("opens", boundaries),
            _get_range_index("closes", boundaries),
        )
    )
    endpoints = intervals.withColumn("range", range_index).select(
        "range", "prefix", F.expr("stack(2, opens, 1, closes, -1) AS (place, change)")
    )
    running_window = Window.partitionBy("range").orderBy("place", F.desc("change"))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("change").over(running_window).cast("int").alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1

    def get_prefix_at_level(level: int) -> Column:
        is_push = (F.col("change") == 1) & (F.col("depth") == level)
        return F.last(F.when(is_push, F.col("prefix")), ignorenulls=True).over(
            running_window
        )

    probes = points.withColumns(
        {"range": _get_range_index("place", boundaries), "change": F.lit(0)}
    )
    events = probes.unionByName(endpoints, allowMissingColumns=True).select("*", depth)
    stack = F.slice(
        F.array(*map(get_prefix_at_level, range(1, max_depth + 1))), 1, F.col("depth")
    )
    return (
        events.withColumn("stack", stack)
        .filter(F.col("change") == 0)
        .select("row.*", "stack")
    )
