"""Explode the flat catalogue's prototypes into slot-level and member-level rows.

A slot's members are its own type and, for a slice or tuple, its elements. The row of the container
itself is called a wrapper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.paths import SYMBOL_FIELDS
from sigatlas.functions.text import format_generics
from sigatlas.operators.flat import assemble_prototypes
from sigatlas.operators.joins import lookup, bloom_lookup
from sigatlas.operators.records import (
    distinct_functions,
    non_null_slots,
    slot_labels,
    unpivot_signatures,
)
from sigatlas.operators.views import with_generics

MEMBER_COLUMNS = (
    "kind",
    "slot_order",
    "category",
    "item_order",
    "is_wrapper",
    "lookup_key",
    *SYMBOL_FIELDS,
    "generic_args",
)


def expand_members(functions: DataFrame, views: DataFrame) -> DataFrame:
    """Explode each original prototype into one row per slot and per slice or tuple element."""
    declared = views.filter(F.col("via_crate").isNull()).select(
        "lookup_key", "category", "members"
    )
    slots = _join_slot_views(functions, declared, "proto_qual", "owner_generics")
    return _explode_members(slots, "proto_qual")


def reexport_variants(functions: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per function and crate that re-exports any of its members."""
    reexported = views.filter(F.col("n_mapped") > 0).select(
        "lookup_key", "via_crate", "n_mapped"
    )
    slots = unpivot_signatures(
        distinct_functions(functions), "function_key", "proto_qual"
    )
    return (
        bloom_lookup(slots, reexported, "lookup_key")
        .groupBy("function_key", "proto_qual", "via_crate")
        .agg(
            F.sum("n_mapped").alias("n_mapped"),
            F.bool_or(F.col("kind") == "owner").alias("owner_mapped"),
        )
        .drop("function_key")
    )


def remap_members(functions: DataFrame, views: DataFrame) -> DataFrame:
    """Return the members of each variant, using the paths of the re-exporting crate."""
    view_members = views.select("lookup_key", "via_crate", "category", "members")
    prototypes = assemble_prototypes(
        functions, view_members, "proto_qual", "owner_generics"
    )
    slots = _explode_slots(prototypes.filter(F.col("via_crate").isNotNull()))
    return _explode_members(slots, "proto_qual", "via_crate")


def qualify_members(functions: DataFrame, views: DataFrame) -> DataFrame:
    """Return the qualified name of each member of the original and variant prototypes.

    Wrapper rows are excluded; a container owner's generics are attached to its first element.
    """
    view_members = views.select("lookup_key", "via_crate", "category", "members")
    prototypes = assemble_prototypes(
        functions, view_members, "proto_qual", "owner_generics"
    )
    members = _explode_members(
        _explode_slots(prototypes), "proto_qual", "via_crate", "owner_generics"
    )
    generics = F.when(F.col("item_order") == 1, format_generics(_slot_generics(), ", "))
    return members.filter(~F.col("is_wrapper")).select(
        "proto_qual",
        "via_crate",
        "kind",
        "slot_order",
        "category",
        "item_order",
        F.concat_ws("::", "crate_symbol", "module_symbol", generics, "symbol").alias(
            "qual_symbol"
        ),
    )


def render_slots(functions: DataFrame, rendered_views: DataFrame) -> DataFrame:
    """Render the short and qualified text of every slot of the original and variant prototypes."""
    texts = rendered_views.drop("names", "crates")
    prototypes = assemble_prototypes(functions, texts, "proto_qual", "owner_generics")
    qual_text = with_generics(
        F.col("qual_text"), F.col("generics_at"), _slot_generics()
    )
    return _explode_slots(prototypes).select(
        "proto_qual",
        "via_crate",
        "kind",
        "slot_order",
        "brief_text",
        qual_text.alias("qual_text"),
    )


def used_members(
    functions: DataFrame, views: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the member keys and names that originals and variants use in the given slot kinds.

    Every view of a used type appears in some prototype, so there is no need to build prototypes.
    """
    used_keys = non_null_slots(functions, kinds=kinds).select("lookup_key").distinct()
    return views.join(used_keys, "lookup_key", "left_semi").select(F.inline("members"))


def type_names(functions: DataFrame, views: DataFrame) -> DataFrame:
    """Return the searchable short names, each with its count of distinct type keys."""
    members = used_members(functions, views, ["arg", "return"])
    return members.groupBy("symbol").agg(F.count_distinct("lookup_key").alias("n_keys"))


def _join_slot_views(
    functions: DataFrame, views: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join the slots of each distinct function to every view of their type."""
    slots = unpivot_signatures(distinct_functions(functions), *extra_cols)
    return lookup(slots, views, "lookup_key", like=unpivot_signatures(functions))


def _explode_slots(prototypes: DataFrame) -> DataFrame:
    return prototypes.select("*", F.inline("slots")).withColumns(slot_labels())


def _slot_generics() -> Column:
    return F.when(F.col("kind") == "owner", F.col("owner_generics")).otherwise(
        F.array()
    )


def _explode_members(slots: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each slot into one row for its own type and one for each of its elements."""
    members = slots.select(
        *extra_cols,
        "kind",
        "slot_order",
        "category",
        _slot_generics().alias("generic_args"),
        (F.size("members") > 1).alias("is_container"),
        F.posexplode("members").alias("place", "member"),
    ).select("*", "member.*")
    is_element = F.col("place") > 0
    return members.withColumns(
        {
            "category": F.when(is_element, F.col("category")).otherwise("nominal"),
            "item_order": F.greatest("place", F.lit(1)),
            "is_wrapper": F.col("is_container") & ~is_element,
            "generic_args": F.when(is_element, F.array()).otherwise(
                F.col("generic_args")
            ),
        }
    ).select(*extra_cols, *MEMBER_COLUMNS)
