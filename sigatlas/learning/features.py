"""Train/holdout split and sparse feature hashing shared by the models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigatlas.sources.staging import stage_compact

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag signatures in the holdout set, consistently across runs and duplicate rows."""
    return F.crc32("proto_qual") % _HOLDOUT_MODULUS == 0


def tokens(**feature_cols: Column) -> Column:
    """Build a `name=value` token for each element of each array; null is a distinct value."""

    def prefix_values(name: str) -> Column:
        return F.transform(
            feature_cols[name], lambda value: F.concat_ws("=", F.lit(name), value)
        )

    return F.concat(*map(prefix_values, feature_cols))


def hash_features(
    examples: DataFrame,
    key: str,
    n_features: int,
    value_agg: Column | None = None,
    **extra_aggs: Callable[[str], Column],
) -> DataFrame:
    """Build a sparse `features` vector per `key` from the `tokens` of all its rows.

    Each token is hashed to a feature index, whose value is 1 or, if given, `value_agg` over its
    tokens. Tokens are merged by index first, so vector and model sizes do not grow with the data.
    `extra_aggs` maps other columns to aggregate functions, which must support re-aggregating their
    own partial results.
    """

    def hash_to_index(token: Column) -> Column:
        return F.when(token.isNotNull(), F.pmod(F.hash(token), F.lit(n_features)))

    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in extra_aggs.items()]
    if value_agg is None:
        # Shuffle each row's indices as one array to avoid repeating a long key for every index.
        row_indices = F.array_compact(F.transform("tokens", hash_to_index)).alias(
            "indices"
        )
        hashed = examples.select(key, row_indices, *extra_aggs).repartition(key)
        indices = F.sort_array(F.array_distinct(F.flatten(F.collect_set("indices"))))
        values = F.array_repeat(F.lit(1.0), F.size(indices))
    else:
        hashed = (
            examples.withColumn("token", F.explode_outer("tokens"))
            .groupBy(key, hash_to_index(F.col("token")).alias("index"))
            .agg(value_agg.alias("value"), *agg_exprs)
        )
        entry = F.when(F.col("index").isNotNull(), F.struct("index", "value"))
        entries = F.sort_array(F.collect_list(entry))
        indices = entries["index"]
        values = entries["value"]
    # Use VectorUDT's storage format, as no built-in function makes a sparse vector from two arrays.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_features).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    parsed = F.from_json(
        F.to_json(F.struct(vector_struct.alias("v"))),
        StructType().add("v", VectorUDT()),
    )
    return stage_compact(
        hashed.groupBy(key).agg(parsed["v"].alias("features"), *agg_exprs)
    )
