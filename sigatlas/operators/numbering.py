"""Assign dense (consecutive) ids to tables of any size.

A global `row_number` would move every row to one partition. Instead, each partition generates
sparse ids, which are materialized to keep them stable and then offset to close the gaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sigatlas.sources.staging import stage, stage_compact

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
ROW_BITS = 33


def add_sparse_ids(df: DataFrame, last: Column | None = None) -> DataFrame:
    """Add sparse ids for `to_dense_ids`; rows where `last` is true get the highest dense ids."""
    if last is None:
        ordered = df.withColumn("_last", F.lit(0))
    else:
        ordered = df.withColumn("_last", last.cast("int")).sortWithinPartitions("_last")
    return ordered.withColumn("_mark", F.monotonically_increasing_id())


def _run_id() -> Column:
    return (F.shiftright("_mark", ROW_BITS) * 2 + F.col("_last")).cast("int")


def _collect_id_runs(sparse_df: DataFrame, *group_cols: str) -> list[Row]:
    """Collect the runs of consecutive sparse ids; a group has at most two per source partition."""
    runs = sparse_df.groupBy("_last", _run_id().alias("run"), *group_cols)
    return sorted(
        runs.agg(F.min("_mark").alias("first"), F.count("*").alias("length")).collect()
    )


def _compact_ids(
    sparse_df: DataFrame, runs: Iterable[Row], id_col: str, start: int
) -> DataFrame:
    offsets = {}
    for run in runs:
        offsets[run.run] = start - run.first
        start += run.length
    offset_array = [
        offsets.get(run_id, 0) for run_id in range(max(offsets, default=0) + 1)
    ]
    offset = F.from_json(F.lit(json.dumps(offset_array)), "array<bigint>")[_run_id()]
    return sparse_df.select((F.col("_mark") + offset).alias(id_col), "*").drop(
        "_last", "_mark"
    )


def to_dense_ids(sparse_df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Convert the ids of a materialized `add_sparse_ids` result to consecutive ids from `start`."""
    return _compact_ids(sparse_df, _collect_id_runs(sparse_df), id_col, start)


def add_ordered_sparse_ids(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add sparse ids for `to_dense_ids` in the given order, breaking ties arbitrarily."""
    # Including the source partition id in the range key lets a skewed sort key span several tasks.
    with_source = df.withColumn("_source", F.spark_partition_id())
    partitioned = with_source.repartitionByRange(*order_by, "_source").drop("_source")
    return add_sparse_ids(partitioned.sortWithinPartitions(*order_by))


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id", start: int = 1
) -> DataFrame:
    """Assign consecutive ids in the given order, breaking ties arbitrarily."""
    return to_dense_ids(
        stage_compact(add_ordered_sparse_ids(df, order_by)), id_col, start
    )


def dictionary(df: DataFrame, column: str, start: int = 1) -> DataFrame:
    """Return the distinct non-null values of a column, with an `id` in code point order."""
    return assign_ids(df.select(column).dropna().distinct(), [column], start=start)


def dictionaries(**tables: DataFrame) -> dict[str, DataFrame]:
    """Build a `dictionary` for each single-column table, sharing one id assignment pass."""
    tagged = (
        df.toDF("value").withColumn("name", F.lit(name)) for name, df in tables.items()
    )
    distinct = reduce(DataFrame.union, tagged).dropna().distinct()
    entries = stage(add_ordered_sparse_ids(distinct, ["name", "value"]))
    runs = _collect_id_runs(entries, "name")

    def build_dictionary(name: str) -> DataFrame:
        table_runs = (run for run in runs if run.name == name)
        with_ids = _compact_ids(
            entries.filter(F.col("name") == name), table_runs, "id", start=1
        )
        return with_ids.select("id", "value").toDF("id", *tables[name].columns)

    return {name: build_dictionary(name) for name in tables}
