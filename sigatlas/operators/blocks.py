"""Join and regroup rows in blocks of consecutive ids, keeping partition sizes bounded.

Adjacent functions share most of their types and much of their text. Each block looks up a type
only once, and compresses well because its rows are shuffled together.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.operators.joins import fits_broadcast, lookup

# This many functions, exploded into slots, can be sorted in a few hundred megabytes of memory.
FUNCTIONS_PER_TASK = 150_000
# The same memory budget fits more links, which hold little more than a key and a few ids.
LINKS_PER_TASK = 750_000
_BLOCK_BITS = 11


def task_count(df: DataFrame, rows_per_task: int = FUNCTIONS_PER_TASK) -> int:
    """Return the number of partitions to use for rows that fan out after the shuffle.

    Spark sizes partitions by compressed bytes, which would give a task more rows than it can hold.
    """
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(ceil(n_rows / rows_per_task), min(n_rows >> _BLOCK_BITS, n_cores), 2)


def lookup_links(
    links: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    rows_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Run `lookup` with one task per `rows_per_task` rows, counting both sides of the join.

    Links compress so well that Spark's size-based partitioning makes a task sort many millions.
    """
    if fits_broadcast(table):
        return lookup(links, table, on, how)
    n_tasks = task_count(links.select(on).union(table.select(on)), rows_per_task)
    return lookup(links, table, on, how, n_tasks=n_tasks)


def lookup_by_block(
    df: DataFrame,
    table: DataFrame,
    on: str,
    id_column: str,
    n_tasks: int,
    explode_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left join `df` to `table`, adding a `block` that buckets consecutive `id_column` values.

    Rows are shuffled once, by block, which avoids key skew and lets the result be grouped by
    `block` and other columns without another shuffle. Both inputs are read repeatedly, so stage
    them first. Rows with several join keys are shuffled unexploded; `explode_keys` must then
    produce one row per key and preserve `block`.
    """
    df = df.withColumn("block", F.shiftright(id_column, _BLOCK_BITS))
    partitioned = explode_keys(df.repartition(n_tasks, "block"))
    if fits_broadcast(table):
        return lookup(partitioned, table, on, "left")
    block_keys = (
        explode_keys(df).filter(F.col(on).isNotNull()).select("block", on).distinct()
    )
    packed = table.select(on, F.struct(*table.drop(on).columns).alias("_match"))
    matches = block_keys.join(packed, on).repartition(n_tasks, "block")
    # A union of co-partitioned DataFrames preserves their partitioning.
    return (
        partitioned.unionByName(matches, allowMissingColumns=True)
        .withColumn(
            "_matches", F.collect_list("_match").over(Window.partitionBy(on, "block"))
        )
        .filter(F.col("_match").isNull())
        .select(*partitioned.columns, F.inline_outer("_matches"))
    )
