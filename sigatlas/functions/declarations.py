"""Expressions over the `decl` struct of a type record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigatlas.functions.paths import SYMBOL_FIELDS

CATEGORIES = ("nominal", "slice", "tuple")


def category() -> Column:
    """Classify the declared type as `slice`, `tuple` or otherwise `nominal`."""
    return (
        F.when(F.col("decl.slice_member").isNotNull(), "slice")
        .when(F.col("decl.tuple_members").isNotNull(), "tuple")
        .otherwise("nominal")
    )


def element_values(field: str) -> Column:
    """Extract `field` from each slice or tuple element; return an empty array for other types."""
    return F.coalesce(
        f"decl.slice_member.{field}", f"decl.tuple_members.{field}", F.array()
    )


def members() -> Column:
    """Return the lookup key and symbol fields of the type, followed by those of its elements."""
    declared_type = F.struct(
        "lookup_key", *(F.col(f"decl.{name}").alias(name) for name in SYMBOL_FIELDS)
    )
    elements = F.coalesce("decl.slice_member", "decl.tuple_members", F.array())
    return F.concat(F.array(declared_type), elements)
