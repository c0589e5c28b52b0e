"""Resolve each type key to one canonical definition when multiple crates declare it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions import declarations as decl
from sigatlas.functions.paths import SYMBOL_FIELDS
from sigatlas.operators.joins import lookup
from sigatlas.operators.numbering import assign_ids
from sigatlas.operators.ranking import first_per_key
from sigatlas.sources.staging import stage


def choose_declarations(type_decl: DataFrame) -> DataFrame:
    """Select one declaration per key, ranking `Self` aliases last and then by lowest `src_crate`.

    `members` holds the key and names of the type itself, followed by those of its elements.
    """
    is_alias = F.col("decl.alias").isNotNull()
    canonical = type_decl.groupBy("lookup_key").agg(
        F.min_by("decl", F.struct(is_alias, "src_crate")).alias("decl")
    )
    return canonical.select(
        "lookup_key",
        is_alias.alias("is_alias"),
        decl.category().alias("category"),
        decl.members().alias("members"),
    )


def type_mentions(declarations: DataFrame) -> DataFrame:
    """Return one row for each declared type and each of its elements, with their key and names.

    An element has its container as `parent_key` and a 1-based `item_order`; the type itself has
    null and 0. Both have the declaration's `category`.
    """
    members = declarations.select(
        "lookup_key", "category", F.posexplode("members").alias("item_order", "member")
    )
    parent_key = F.when(F.col("item_order") > 0, F.col("lookup_key")).alias(
        "parent_key"
    )
    return members.select(parent_key, "category", "item_order", "member.*")


def known_types(declarations: DataFrame) -> DataFrame:
    """Return every key's names and `origin`: `declared`, or `element` if only seen in a container.

    An undeclared key takes its names from its first mention in the container with the lowest key.
    """
    first_mentions = first_per_key(
        type_mentions(declarations), ["lookup_key"], ["parent_key", "item_order"]
    )
    origin = F.when(F.col("item_order") == 0, "declared").otherwise("element")
    return first_mentions.select("lookup_key", *SYMBOL_FIELDS, origin.alias("origin"))


def register_types(declarations: DataFrame) -> DataFrame:
    """Build the type registry: `known_types` with ids in key order, declared types first."""
    with_ids = assign_ids(known_types(declarations), ["origin", "lookup_key"])
    return with_ids.select("lookup_key", "id", *SYMBOL_FIELDS, "origin")


def keys_using(types: DataFrame, type_decl: DataFrame) -> DataFrame:
    """Return each row of `types` once per slot key (`lookup_key`) that uses its `used_key`.

    A key uses itself and every element listed in any of its declarations.
    """
    types = stage(types)
    elements = type_decl.select(
        "lookup_key", F.explode(decl.element_values("lookup_key")).alias("used_key")
    )
    element_usages = lookup(elements, types, "used_key").distinct()
    return stage(
        element_usages.unionByName(types.withColumn("lookup_key", F.col("used_key")))
    )
