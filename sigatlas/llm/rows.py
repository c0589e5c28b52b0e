"""Join narrow result tables back to their wide source rows.

Each source row is packed into a single struct during the join to avoid column name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.joins import fits_broadcast, lookup
from sigatlas.sources.staging import stage

# Caps the size of the broadcast key bitmap; additional keys only raise the false positive rate.
MAX_BITMAP_WORDS = 1 << 21


def document_key() -> Column:
    """Build a join `key` that distinguishes documents even if their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Run `lookup` on wide rows with few matches, shuffling only the rows that may match.

    If `lookup_df` is too large to broadcast, the rows are pre-filtered with a bitmap of its keys.
    """
    if fits_broadcast(lookup_df):
        return lookup(rows, lookup_df, on, how)
    key_hash = F.xxhash64(on)
    n_words = min(lookup_df.count() + 1, MAX_BITMAP_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = stage(lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits")))
    probed_df = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = lookup(
        stage(probed_df.filter(may_match).select(*rows.columns)), lookup_df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = probed_df.filter(~may_match).select(*rows.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _pack_rows(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(F.struct("*").alias("row"), key.alias("key"))


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing the given columns."""
    output_columns = {
        name: F.col("row")[name] for name in packed_df.schema["row"].dataType.names
    }
    names_by_lowercase = {name.lower(): name for name in output_columns}
    for name, column in columns.items():
        if names_by_lowercase.get(name, name) != name:
            del output_columns[names_by_lowercase[name]]
        output_columns[name] = column
    return packed_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def left_join_packed(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct and left join `lookup_df` on `key`; see `unpack_rows`."""
    return lookup(_pack_rows(rows, key), lookup_df, "key", "left")


def anti_join_by_key(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` has no match in `lookup_df`."""
    return unpack_rows(
        sparse_lookup(
            _pack_rows(rows, key), lookup_df.select("key"), "key", "left_anti"
        )
    )


def deduplicate_matched_rows(
    rows: DataFrame, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Return one row for each `key` that has a match in `lookup_df`."""
    matched_df = sparse_lookup(
        _pack_rows(rows, key), lookup_df.select("key"), "key", "left_semi"
    )
    return unpack_rows(matched_df.dropDuplicates(["key"]))
