"""Map traits to their implementing types.

The catalogues lack this mapping because they list trait impl methods under the trait only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.extraction import describe_types
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage
from sigatlas.sources.tables import Facts

_IMPL_KEY_COLUMNS = ("trait_key", "type_key")


def trait_implementors(facts: Facts) -> DataFrame:
    """Return, per trait and implementing type, the impl and crate counts, method names, and whether
    all impls are deprecated. Inherent impls and unresolved references are excluded."""
    type_keys = stage(describe_types(facts.type_facts).select("ref_id", "lookup_key"))
    resolved = impls = facts.impl_facts.dropna(subset=["trait_ref_id", "self_ref_id"])
    for ref_col, key_col in zip(("trait_ref_id", "self_ref_id"), _IMPL_KEY_COLUMNS):
        resolved = lookup(
            resolved, type_keys.toDF(ref_col, key_col), ref_col, like=impls
        )
    resolved = stage(
        resolved.select(
            "impl_id", *_IMPL_KEY_COLUMNS, F.col("since").isNotNull().alias("has_since")
        )
    )

    method = F.when(F.col("item_kind") == "impl_fn", F.col("name")).alias("method")
    items = lookup(facts.fn_facts, resolved, "impl_id").select(
        *_IMPL_KEY_COLUMNS, "crate", method
    )
    per_crate = (
        resolved.unionByName(items, allowMissingColumns=True)
        .groupBy(*_IMPL_KEY_COLUMNS, "crate")
        .agg(
            F.count("impl_id").alias("n_impls"),
            F.collect_set("method").alias("methods"),
            F.bool_and("has_since").alias("is_deprecated"),
        )
    )
    return per_crate.groupBy(*_IMPL_KEY_COLUMNS).agg(
        F.sum("n_impls").alias("n_impls"),
        F.count("crate").alias("n_crates"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("methods")))).alias(
            "methods"
        ),
        F.bool_and("is_deprecated").alias("is_deprecated"),
    )
