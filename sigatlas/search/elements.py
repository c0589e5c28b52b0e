"""Flat catalog search that renders only candidate prototypes, so it needs no prebuilt catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.operators import flat
from sigatlas.operators.joins import lookup
from sigatlas.operators.records import normalize_generics
from sigatlas.operators.views import render_views, type_views
from sigatlas.sources.staging import stage
from sigatlas.sources.tables import Records


def _contains_type_name(
    names_column: str, symbol: str, categories: Sequence[str]
) -> Column:
    return F.exists(
        names_column,
        lambda name: (name.symbol == symbol)
        & name.category.isin("nominal", *categories),
    )


def search_by_element(
    records: Records,
    arg_type: str,
    return_type: str,
    arg_categories: Sequence[str] = (),
    return_categories: Sequence[str] = (),
) -> DataFrame:
    """Find original and variant prototypes that take `arg_type` and return `return_type`.

    Include `slice` or `tuple` in the argument or return categories to also match elements of those
    containers. For a stored flat catalog, `matching_ids` finds the same prototypes.
    """
    rendered_views = stage(
        render_views(type_views(records.type_decl, records.import_map))
    )
    return_views = rendered_views.filter(
        _contains_type_name("names", return_type, return_categories)
    )
    return_keys = stage(return_views.select(F.col("lookup_key").alias("return_key")))
    candidates = lookup(
        normalize_generics(records.fn_decl), return_keys, "return_key", "left_semi"
    )
    return (
        flat.render_prototypes(candidates, rendered_views)
        .filter(F.col("qual_symbol").isNotNull())
        .filter(_contains_type_name("arg_names", arg_type, arg_categories))
        .filter(_contains_type_name("return_names", return_type, return_categories))
        .select("via_crate", "qual_symbol", "brief_symbol")
    )
