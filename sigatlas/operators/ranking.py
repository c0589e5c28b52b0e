"""Select the top rows per group, reducing on the map side first to limit the effect of skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the first row per key in the given order, with any aggregates over the key's rows."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        F.min_by(values, F.struct(*order_by)).alias("_row"), *aggs
    )
    return grouped.select(*keys, "_row.*", *grouped.columns[len(keys) + 1 :])


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the rows with a dense rank of at most `k` in each group, with their 1-based `rank`.

    Spark applies the limit within every map task, so only each task's top rows are shuffled.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
