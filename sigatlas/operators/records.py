"""Normalize and deduplicate function records, and unpivot them into slots.

A slot is one position of a signature: its owner, an argument or its return.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.text import fingerprint
from sigatlas.operators.numbering import assign_ids, dictionary
from sigatlas.sources.tables import Records

# Two records describe the same function when they match on these columns.
IDENTITY_COLUMNS = (
    "proto",
    "proto_qual",
    "owner_key",
    "owner_generics",
    "return_key",
    "arg_keys",
    "deprecated",
)

# Sorting slots by `position` gives signature order; arguments use their 1-based index.
OWNER_POSITION = 0
RETURN_POSITION = 2**31 - 1

# The source fields for `record_key` and `detail` in `list_records`, by dataset.
_LISTED_FIELDS = {
    "fn_decl": ("proto_qual", "deprecated"),
    "type_decl": ("lookup_key", "decl.symbol"),
    "import_map": ("from_type", "to_type"),
}


def list_records(records: Records, *extra_cols: str) -> DataFrame:
    """Return one summary row for every record of the three datasets."""
    listings = (
        df.select(
            "src_crate",
            F.lit(dataset).alias("dataset"),
            F.col(_LISTED_FIELDS[dataset][0]).alias("record_key"),
            F.col(_LISTED_FIELDS[dataset][1]).alias("detail"),
            *extra_cols,
        )
        for dataset, df in records.by_crate().items()
    )
    return reduce(DataFrame.unionByName, listings)


def normalize_generics(fn_decl: DataFrame) -> DataFrame:
    """Flatten function records to the schema all jobs use, defaulting null generics to empty.

    Only owners have generics, and arguments are listed in order, so the other slots are reduced to
    their keys. Columns that are not part of a record pass through.
    """
    return fn_decl.withColumns(
        {
            "owner_key": F.col("owner.lookup_key"),
            "owner_generics": F.coalesce("owner.generic_args", F.array()),
            "return_key": F.col("ret_decl.lookup_key"),
            "arg_keys": F.col("args.lookup_key"),
        }
    ).drop("owner", "ret_decl", "args")


def dedupe_records(records: DataFrame) -> DataFrame:
    """Deduplicate records across source crates, counting occurrences in `n_copies`."""
    return records.groupBy(*records.drop("src_crate").columns).agg(
        F.count("*").alias("n_copies")
    )


def function_key() -> Column:
    """Return a fingerprint that identifies a function regardless of its source crate."""
    return fingerprint(*IDENTITY_COLUMNS).alias("function_key")


def distinct_functions(functions: DataFrame) -> DataFrame:
    """Deduplicate functions and add a `function_key` that is stable across runs."""
    return dedupe_records(functions.select(*IDENTITY_COLUMNS)).select(
        "*", function_key()
    )


def clean_functions(functions: DataFrame) -> DataFrame:
    """Deduplicate functions and assign dense ids independent of input order and duplicates."""
    sort_cols = [
        F.col("owner_key"),
        F.col("proto"),
        F.col("proto_qual"),
        F.array_join("owner_generics", ","),
        F.col("deprecated"),
        F.col("return_key"),
        F.array_join("arg_keys", ","),
        F.col("owner_generics"),
        F.col("arg_keys"),
    ]
    deduped = dedupe_records(functions.select(*IDENTITY_COLUMNS))
    return assign_ids(deduped, [column.asc_nulls_last() for column in sort_cols])


def generic_names() -> Column:
    """Return the generic parameters in scope for a function: its owner's and its own."""
    function_generics = F.split(F.regexp_extract("proto", "<(.*)>", 1), ", ")
    return F.array_remove(F.concat("owner_generics", function_generics), "")


def slot_keys() -> Column:
    """Return an array of the owner, argument and return keys, with null for an absent slot."""
    return F.concat(F.array("owner_key"), "arg_keys", F.array("return_key"))


def slot_labels() -> dict[str, Column]:
    """Derive a slot's `kind` and `slot_order` columns from its `position`."""
    position = F.col("position")
    kind = F.when(position == OWNER_POSITION, "owner").when(
        position == RETURN_POSITION, "return"
    )
    is_argument = ~position.isin(OWNER_POSITION, RETURN_POSITION)
    return {
        "kind": kind.otherwise("arg"),
        "slot_order": F.when(is_argument, position).otherwise(1),
    }


def unpivot_signatures(functions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per slot; absent owners and returns are included with a null `lookup_key`."""
    slots = functions.withColumn("n_args", F.size("arg_keys")).select(
        *extra_cols, "n_args", F.posexplode(slot_keys()).alias("place", "lookup_key")
    )
    index = F.col("place")
    position = (
        F.when(index > F.col("n_args"), RETURN_POSITION)
        .otherwise(index)
        .alias("position")
    )
    return slots.select(*extra_cols, position, "lookup_key").withColumns(slot_labels())


def non_null_slots(
    functions: DataFrame,
    *extra_cols: str,
    kinds: Sequence[str] = ("owner", "arg", "return"),
) -> DataFrame:
    """Return the `kind` and `lookup_key` of every non-null slot of the given kinds."""
    slots = unpivot_signatures(functions, *extra_cols)
    filtered = slots.filter(
        F.col("lookup_key").isNotNull() & F.col("kind").isin(*kinds)
    )
    return filtered.select(*extra_cols, "kind", "lookup_key")


def deprecation_versions(functions: DataFrame) -> DataFrame:
    """Build the dimension table of deprecation labels, with ids in lexicographic order."""
    return dictionary(functions.select(F.col("deprecated").alias("since")), "since")
