"""Skew-aware joins using broadcasting, key salting and Bloom filters.

A handful of types, such as `bool` or `Result`, appear in a large share of all signatures, and one
generated crate can dwarf all others. A plain shuffle join sends each such hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from sigatlas.sources.staging import stage, stage_compact

SAMPLE_FRACTION = 0.01
# Sample counts up to this value are too small to extrapolate; the key is estimated at one row.
MIN_SAMPLE_HITS = 10
# A hot key is split into salt buckets of at most this fraction of the average task load.
HOT_KEY_LOAD_FRACTION = 0.25
# A Bloom filter is capped at 2**20 words; more keys only raise its false positive rate.
_WORD_BITS = 20


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The size is that of the files that the table reads, multiplied across joins. Stage the result
    of a join or of a selective filter to have its real size count.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join large, possibly skewed `rows` to a `table`: inner, left, left_semi or left_anti.

    The table is broadcast if it fits; if only `rows` fits, the table is first filtered to its keys.
    If it is still too large, hot keys are salted on a two-dimensional grid: each side is split
    along one dimension and replicated along the other. A key's load is its row count, multiplied in
    an inner join by its row count in the table. Load is estimated from a sample of `rows`, or of
    `like`, a cheaper DataFrame with a similar key distribution. Sampling affects only partitioning,
    never the result. The salted join uses `n_tasks` partitions, or as many as Spark chooses.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(table)
    if not can_broadcast and fits_broadcast(rows):
        table = stage(prefilter(table, rows.select(*keys).distinct()))
        can_broadcast = fits_broadcast(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), keys, how)

    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    sample_source = rows if like is None else like
    salt_factors = F.broadcast(
        _compute_salt_factors(
            sample_source, table if how == "inner" else table.limit(0), keys, n_tasks
        )
    )
    salt_cols = "_height", "_width"

    def add_salt(df: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        with_factors = df.select("*", _key_hash(keys)).join(
            salt_factors, "_hash", "left"
        )
        salt = F.when(
            F.col(split_col) > 1, F.pmod(_deterministic_salt(df), F.col(split_col))
        ).otherwise(0)
        replica_ids = F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1)
        salted = with_factors.withColumn(split_col, salt)
        replicated = salted.select(
            *df.columns, split_col, F.explode(replica_ids).alias(replica_col)
        )
        if n_tasks is None:
            return replicated
        # Cast before repartitioning: an implicit cast on a join key would cause another shuffle.
        aligned = replicated.withColumn(replica_col, F.col(replica_col).cast("long"))
        return aligned.repartition(n_tasks, *keys, *salt_cols)

    joined = add_salt(rows, *salt_cols).join(
        add_salt(table, *salt_cols[::-1]), [*keys, *salt_cols], how
    )
    return joined.drop(*salt_cols)


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` if it can be broadcast; otherwise return `rows` unchanged."""
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like `prefilter`, but use a Bloom filter for a large `keys_df`; may keep false positives."""
    return (
        prefilter(rows, keys_df)
        if fits_broadcast(keys_df)
        else _split_by_bloom_filter(rows, keys_df)[0]
    )


def bloom_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a selective `lookup` in a staged table, shuffling only rows that pass a Bloom filter."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return lookup(rows, table, keys, how)
    candidates, unmatched = _split_by_bloom_filter(rows, table.select(*keys))
    joined = lookup(stage_compact(candidates), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of `bit_index`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches by a broadcast Bloom filter of `keys_df`."""
    key_hash = _key_hash(keys_df.columns)
    word_index = F.shiftrightunsigned("_hash", 64 - _WORD_BITS)
    bit1, bit2, bit3 = (bit_mask(F.shiftright("_hash", shift)) for shift in (0, 6, 12))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    bloom_filter = F.broadcast(stage(bloom_filter))
    probed = rows.select("*", key_hash).join(
        bloom_filter, word_index == F.col("_word"), "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def _key_hash(keys: list[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys)).alias("_hash")


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a retry-safe salt that also differs between duplicate rows in different partitions.

    Floating-point sums and collected lists can depend on row order, so such types are not hashed.
    """
    stable_types = (BinaryType, IntegralType, StringType)
    columns = (
        field.name for field in rows.schema if isinstance(field.dataType, stable_types)
    )
    return F.hash(F.lit(0), *columns).cast("long") + F.spark_partition_id()


def _compute_salt_factors(
    rows: DataFrame, table: DataFrame, keys: list[str], n_tasks: int | None = None
) -> DataFrame:
    """Return each hot key's hash and salt factors: `_height` for `rows` and `_width` for `table`.

    A hot key exceeds `HOT_KEY_LOAD_FRACTION` of a task's load, so there are at most a few per task.
    """
    n_partitions = n_tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sampled = df.sample(SAMPLE_FRACTION, seed=int(is_left))
        return sampled.select(_key_hash(keys), F.lit(is_left).alias("is_row"))

    def estimate_count(hits: Column) -> Column:
        return F.when(hits > MIN_SAMPLE_HITS, hits / SAMPLE_FRACTION).otherwise(1.0)

    n_left = estimate_count(F.count_if("is_row"))
    n_right = estimate_count(F.count_if(~F.col("is_row")))
    load = F.greatest(n_left * n_right, F.count("*") / SAMPLE_FRACTION).alias("load")
    per_key = sample_keys(rows, True).union(sample_keys(table, False)).groupBy("_hash")
    key_loads = per_key.agg(load, (n_left / n_right).alias("ratio"))

    target_load = key_loads.agg(
        F.sum("load") * HOT_KEY_LOAD_FRACTION / n_partitions
    ).scalar()
    n_buckets = F.ceil(
        F.col("load")
        / F.greatest(target_load, F.lit(MIN_SAMPLE_HITS / SAMPLE_FRACTION))
    )
    hot_keys = key_loads.withColumn("cells", n_buckets).filter(F.col("cells") > 1)
    height = F.least("cells", F.ceil(F.sqrt(F.col("cells") * F.col("ratio"))))
    factors = {"_height": height, "_width": F.ceil(F.col("cells") / height)}
    return stage(
        hot_keys.select(
            "_hash", *(n.cast("int").alias(name) for name, n in factors.items())
        )
    )
