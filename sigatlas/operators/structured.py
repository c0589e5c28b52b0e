"""Transform records into the id tables of the structured catalogue.

A *context* is a type, either standalone or inside one particular slice or tuple; each has an id.
Steps that return rows per function identify it by the column `by`, normally its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.text import fingerprint
from sigatlas.operators.blocks import lookup_links
from sigatlas.operators.joins import lookup, bloom_prefilter
from sigatlas.operators.numbering import assign_ids, add_ordered_sparse_ids
from sigatlas.operators.records import IDENTITY_COLUMNS, non_null_slots
from sigatlas.operators.types import known_types, type_mentions
from sigatlas.sources.staging import stage


def record_key() -> Column:
    """Return a fingerprint that identifies a function record across catalogue versions."""
    return fingerprint("src_crate", *IDENTITY_COLUMNS).alias("record_key")


def order_prototypes(functions: DataFrame) -> DataFrame:
    """Add sparse ids to all function records, including duplicates, ordered by owner and name."""
    sort_cols = [F.asc_nulls_last("owner_key"), "proto", "proto_qual"]
    return add_ordered_sparse_ids(
        functions.select("src_crate", *IDENTITY_COLUMNS), sort_cols
    )


def contextual_types(declarations: DataFrame) -> DataFrame:
    """Return `type_contexts` with an `id`, ordered by key and then by container."""
    return assign_ids(
        type_contexts(declarations), ["lookup_key", F.asc_nulls_first("parent_key")]
    )


def type_contexts(declarations: DataFrame) -> DataFrame:
    """Return one row per context: a `lookup_key`, its container (`parent_key`), and its names.

    `item_indexes` holds the context's positions in its container's id list, or in its own:
    0 for a plain type or a slice element, and 1-based positions for a tuple element.
    """
    category = F.col("category")
    is_standalone = F.col("parent_key").isNull()
    item_index = F.when(category == "tuple", F.col("item_order")).otherwise(0)
    in_id_list = ~is_standalone | (category == "nominal")
    mentions = type_mentions(declarations).filter(F.col("lookup_key").isNotNull())
    context_category = (
        F.when(is_standalone, "nominal").otherwise(category).alias("category")
    )
    contexts = mentions.groupBy("lookup_key", "parent_key", context_category).agg(
        F.collect_list(F.when(in_id_list, item_index)).alias("item_indexes")
    )
    # Every key has names, so a left join is equivalent and avoids recomputing them for sampling.
    names = known_types(declarations).drop("origin")
    return lookup(contexts, names, "lookup_key", "left", like=mentions)


def type_lists(contexts: DataFrame) -> DataFrame:
    """Return the `category` and ordered `type_ids` stored for a slot of each declared type.

    The empty tuple has no ids, so it produces no row.
    """
    items = contexts.select(
        F.coalesce("parent_key", "lookup_key").alias("lookup_key"),
        "category",
        "id",
        F.explode("item_indexes").alias("item_index"),
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("item_index", "id")))
    type_ids = F.transform(
        sorted_items,
        lambda item: F.struct(
            *(item[name].alias(name) for name in ("id", "item_index"))
        ),
    )
    return items.groupBy("lookup_key", "category").agg(type_ids.alias("type_ids"))


def link_owners(
    functions: DataFrame, contexts: DataFrame, by: str = "prototype_id"
) -> DataFrame:
    """Link each function to every context of its owner's key, with the owner's generics."""
    owners = functions.select(
        by,
        F.col("owner_key").alias("lookup_key"),
        F.col("owner_generics").alias("generic_args"),
    )
    ids = contexts.select("lookup_key", F.col("id").alias("owner_type_id"))
    return lookup_links(owners, ids, "lookup_key").select(
        by, "owner_type_id", "generic_args"
    )


def compose_arguments(
    functions: DataFrame, lists: DataFrame, by: str = "prototype_id"
) -> DataFrame:
    """Join argument types to `type_lists`, returning one row per matched argument."""
    arguments = functions.select(
        by, F.posexplode("arg_keys").alias("place", "lookup_key")
    )
    return lookup(arguments, lists, "lookup_key").select(
        by, (F.col("place") + 1).alias("sort_order"), *lists.drop("lookup_key").columns
    )


def compose_returns(
    functions: DataFrame, lists: DataFrame, by: str = "prototype_id"
) -> DataFrame:
    """Join return types to `type_lists`, returning one row per matched function."""
    returns = functions.select(by, F.col("return_key").alias("lookup_key"))
    return lookup(returns, lists, "lookup_key").select(
        by, *lists.drop("lookup_key").columns
    )


def index_type_usage(
    functions: DataFrame, contexts: DataFrame, by: str = "prototype_id"
) -> DataFrame:
    """Return one row per function, slot kind and context of an argument or return key.

    Only a slot's own key counts: taking `[u8]` does not index a function under `u8`.
    """
    distinct_arguments = functions.withColumn("arg_keys", F.array_distinct("arg_keys"))
    slots = non_null_slots(distinct_arguments, by, kinds=("arg", "return"))
    ids = contexts.select("lookup_key", F.col("id").alias("type_id"), "category")
    return lookup_links(slots, ids, "lookup_key").select(
        by, "kind", "type_id", "category"
    )


def link_deprecation(
    functions: DataFrame, versions: DataFrame, by: str = "prototype_id"
) -> DataFrame:
    """Link each deprecated function to the id of its deprecation version."""
    deprecated = functions.select(by, F.col("deprecated").alias("since")).dropna()
    return lookup(deprecated, versions, "since").select(
        by, F.col("id").alias("deprecated_id")
    )


def link_reexports(
    import_map: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Expand each re-export into edges between all its given source and target contexts."""
    edges = import_map.select("from_type", "to_type").distinct()
    for endpoint, contexts in (("from_type", sources), ("to_type", targets)):
        ids = contexts.select(
            F.col("lookup_key").alias(endpoint), F.col("id").alias(f"{endpoint}_id")
        )
        edges = lookup(
            edges, stage(bloom_prefilter(ids, import_map.select(endpoint))), endpoint
        )
    return edges.select("from_type_id", "to_type_id")
