"""Build and render the per-crate views of each type.

Signatures far outnumber types, so anything that depends only on a type is computed once per type. A
*view* is a type as it is declared (`via_crate` null) or as one crate re-exports it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.paths import SYMBOL_FIELDS, UNKNOWN_NAME
from sigatlas.functions.text import format_generics, enclose
from sigatlas.operators.joins import lookup, bloom_prefilter
from sigatlas.operators.types import choose_declarations, known_types
from sigatlas.sources.staging import stage


def declared_views(declarations: DataFrame) -> DataFrame:
    """Return the declared view of each type, excluding keys that are only a `Self` alias."""
    return declarations.filter(~F.col("is_alias")).select(
        "lookup_key",
        F.lit(None).cast("string").alias("via_crate"),
        "category",
        "members",
        F.lit(0).alias("n_mapped"),
    )


def type_views(type_decl: DataFrame, import_map: DataFrame) -> DataFrame:
    """Return each type's declared view, plus one per crate that re-exports it or an element.

    `n_mapped` counts the members that the crate replaces. Only one re-export hop is followed, and
    any name missing from the target is marked unknown.
    """
    declarations = stage(choose_declarations(type_decl))
    declared = declared_views(declarations)
    members = declared.select(
        "lookup_key", F.posexplode("members.lookup_key").alias("place", "from_type")
    )
    reexport_targets = stage(
        _published_names(type_decl, import_map, known_types(declarations))
    )
    replacements = stage(
        lookup(members, reexport_targets, "from_type")
        .groupBy("lookup_key", "via_crate")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "target"))).alias(
                "swaps"
            )
        )
    )
    remapped = F.transform(
        "members",
        lambda member, index: F.coalesce(F.try_element_at("swaps", index), member),
    )
    candidates = bloom_prefilter(
        declared.select("lookup_key", "category", "members"),
        replacements.select("lookup_key"),
    )
    reexported = replacements.join(candidates, "lookup_key")
    return declared.unionByName(
        reexported.withColumns({"members": remapped, "n_mapped": F.size("swaps")}).drop(
            "swaps"
        )
    )


def _published_names(
    type_decl: DataFrame, import_map: DataFrame, types: DataFrame
) -> DataFrame:
    """Look up each re-export's `target` key and names, skipping crates that define no types."""
    crates = type_decl.select("decl.crate_symbol").distinct()
    reexports = lookup(import_map, crates, "crate_symbol", "left_semi")
    reexports = reexports.select("crate_symbol", "from_type", "to_type").distinct()
    fields = ("lookup_key", *SYMBOL_FIELDS)
    targets = types.select(
        F.col("lookup_key").alias("to_type"), F.struct(*fields).alias("to")
    )
    targets = stage(bloom_prefilter(targets, import_map.select("to_type")))
    target = F.struct(
        *(
            F.coalesce(f"to.{field}", F.lit(UNKNOWN_NAME)).alias(field)
            for field in fields
        )
    )
    return lookup(reexports, targets, "to_type", "left", like=import_map).select(
        "from_type", F.col("crate_symbol").alias("via_crate"), target.alias("target")
    )


def render_views(views: DataFrame) -> DataFrame:
    """Render each view's prototype text, along with its searchable `names` and `crates`.

    A container is rendered from its elements. An owner's generics are inserted before the first
    symbol of `qual_text`, which starts at character `generics_at`.
    """
    members = F.col("members")
    category = F.col("category")
    is_container = F.size(members) > 1
    visible_members = F.when(
        is_container, F.slice(members, 2, F.size(members))
    ).otherwise(members)

    def format_type(texts: Column) -> Column:
        joined = F.array_join(texts, ", ")
        return (
            F.when(~is_container, joined)
            .when(category == "slice", enclose("[", joined, "]"))
            .otherwise(enclose("(", joined, ")"))
        )

    def qualify(member: Column, symbol: Column) -> Column:
        return F.concat_ws(
            "::", member["crate_symbol"], member["module_symbol"], symbol
        )

    def build_name_entry(member: Column, index: Column) -> Column:
        member_category = F.when(index == 0, "nominal").otherwise(category)
        return F.struct(
            member["symbol"].alias("symbol"), member_category.alias("category")
        )

    return views.select(
        "lookup_key",
        "via_crate",
        format_type(visible_members["symbol"]).alias("brief_text"),
        format_type(
            F.transform(visible_members, lambda item: qualify(item, item["symbol"]))
        ).alias("qual_text"),
        (
            F.length(qualify(visible_members[0], F.lit("")))
            + is_container.cast("int")
            + 1
        ).alias("generics_at"),
        F.transform(members, build_name_entry).alias("names"),
        members["crate_symbol"].alias("crates"),
    )


def with_generics(qual_text: Column, generics_at: Column, generics: Column) -> Column:
    """Insert a slot's generics into a rendered view, as in `crate::module::<T, A>::Symbol`."""
    generics_text = F.concat(format_generics(generics, ", "), F.lit("::"))
    return F.coalesce(F.overlay(qual_text, generics_text, generics_at, 0), qual_text)
