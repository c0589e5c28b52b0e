"""Render functions as prototypes for the flat catalogue.

Each function produces one original prototype, plus one variant for each crate that re-exports a
type in its signature under another path. Slots are joined to all views of their type and regrouped
into originals and variants in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.functions.text import format_signature
from sigatlas.operators.blocks import lookup_by_block, task_count
from sigatlas.operators.joins import bloom_lookup
from sigatlas.operators.records import (
    IDENTITY_COLUMNS,
    OWNER_POSITION,
    RETURN_POSITION,
    distinct_functions,
    function_key,
    unpivot_signatures,
)
from sigatlas.operators.views import with_generics
from sigatlas.sources.staging import stage_compact


def assemble_prototypes(
    functions: DataFrame, views: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per original or variant prototype, with its function's `extra_cols`.

    `slots` lists the slots whose type has a view, in signature order, each with that view's
    columns. A variant uses its crate's view where available and falls back to the declared view.
    """
    view_cols = views.drop("lookup_key", "via_crate").columns
    n_tasks = task_count(functions)
    sort_keys = ("owner_key", "proto_qual")
    partitioned = functions.select(*IDENTITY_COLUMNS).repartitionByRange(
        n_tasks, *sort_keys
    )
    # Function keys do not compress, so compute them only after the shuffle.
    ordered = (
        distinct_functions(partitioned)
        .select(*IDENTITY_COLUMNS)
        .sortWithinPartitions(*sort_keys)
    )
    with_ids = stage_compact(
        ordered.withColumn("function_id", F.monotonically_increasing_id())
    )

    def explode_slots(df: DataFrame) -> DataFrame:
        # Every function has an owner row, even if empty, so store the function struct only there.
        packed = df.withColumn("function", F.struct(function_key(), *extra_cols))
        return unpivot_signatures(packed, "function_id", "block", "function").select(
            "function_id",
            "block",
            "position",
            "lookup_key",
            F.when(F.col("position") == OWNER_POSITION, F.col("function")).alias(
                "function"
            ),
        )

    flagged = views.withColumn("has_view", F.lit(True))
    joined = lookup_by_block(
        with_ids, flagged, "lookup_key", "function_id", n_tasks, explode_slots
    )

    slot = F.when(F.col("has_view"), F.struct("position", *view_cols))
    grouped = (
        joined.groupBy("function_id", "block", "via_crate")
        .agg(
            F.first("function", ignorenulls=True).alias("function"),
            F.collect_list(slot).alias("own"),
        )
        .withColumn("filled", F.col("own.position"))
    )

    original_first_window = (
        Window.partitionBy("function_id", "block")
        .orderBy(F.asc_nulls_first("via_crate"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_original = grouped.withColumns(
        {
            "function": F.first("function").over(original_first_window),
            "original": F.first("own").over(original_first_window),
        }
    )
    inherited = F.filter(
        "original", lambda slot: ~F.array_contains("filled", slot["position"])
    )
    all_slots = F.when(F.col("via_crate").isNull(), F.col("own")).otherwise(
        F.concat("own", inherited)
    )
    return with_original.select(
        "function.*", "via_crate", F.sort_array(all_slots).alias("slots")
    )


def render_prototypes(functions: DataFrame, rendered_views: DataFrame) -> DataFrame:
    """Return one row per original or variant prototype, with all fields the catalogue needs.

    Slots without a view are dropped and counted in `lost_slots`. If that leaves no owner,
    `qual_symbol` and `brief_symbol` are null; the function can still be indexed and deprecated.
    """
    slot_flags = (
        F.col(key).isNotNull().cast("int") for key in ("owner_key", "return_key")
    )
    n_slots = sum(slot_flags, F.size("arg_keys"))
    prototypes = assemble_prototypes(
        functions,
        rendered_views,
        "proto",
        "proto_qual",
        "owner_key",
        "owner_generics",
        "deprecated",
        n_slots.alias("n_slots"),
    )

    def get_slot(index: int, expected_position: int) -> Column:
        slot = F.try_element_at("slots", F.lit(index))
        return F.when(slot["position"] == expected_position, slot)

    parts = prototypes.withColumns(
        {"owner": get_slot(1, OWNER_POSITION), "ret": get_slot(-1, RETURN_POSITION)}
    )
    owner, ret = F.col("owner"), F.col("ret")
    has_owner = owner.isNotNull().cast("int")
    has_return = ret.isNotNull().cast("int")

    def get_arg_values(field: str) -> Column:
        return F.slice(
            f"slots.{field}", has_owner + 1, F.size("slots") - has_owner - has_return
        )

    def render_signature(owner_text: Column, field: str) -> Column:
        signature = format_signature(
            owner_text, F.col("proto"), get_arg_values(field), ret[field]
        )
        return F.when(owner.isNotNull(), signature)

    qual_owner = with_generics(
        owner["qual_text"], owner["generics_at"], F.col("owner_generics")
    )
    return parts.select(
        "function_key",
        "via_crate",
        "proto_qual",
        "owner_key",
        "owner_generics",
        "deprecated",
        F.col("proto").alias("symbol"),
        render_signature(qual_owner, "qual_text").alias("qual_symbol"),
        render_signature(owner["brief_text"], "brief_text").alias("brief_symbol"),
        F.array_distinct(owner["crates"]).alias("owner_crates"),
        F.array_distinct(F.flatten(get_arg_values("names"))).alias("arg_names"),
        F.array_distinct(ret["names"]).alias("return_names"),
        (F.col("n_slots") - F.size("slots")).alias("lost_slots"),
    )


def owner_crates(prototypes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per rendered prototype and crate (`symbol`) of its owner's members."""
    crates = prototypes.select(*extra_cols, F.explode("owner_crates").alias("symbol"))
    return crates.filter(F.col("symbol").isNotNull())


def index_type_names(prototypes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one index row per rendered prototype, short type name, kind and category."""
    names_by_kind = F.create_map(
        F.lit("arg"), "arg_names", F.lit("return"), "return_names"
    )
    return (
        prototypes.select(*extra_cols, F.explode(names_by_kind).alias("kind", "names"))
        .select(*extra_cols, "kind", F.inline("names"))
        .select(*extra_cols, "symbol", "kind", "category")
    )


def signature_deprecations(functions: DataFrame) -> DataFrame:
    """Return the distinct deprecation versions (`since`) for each owner key and signature."""
    deprecations = functions.select(
        "owner_key", "proto_qual", F.col("deprecated").alias("since")
    )
    return deprecations.dropna().distinct()


def propagate_deprecation(
    prototypes: DataFrame, functions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per prototype and deprecation version, joined on owner and signature.

    Owner generics are not in the join key, so prototypes that differ only in those share versions.
    """
    versions = stage_compact(signature_deprecations(functions))
    keys = ["owner_key", "proto_qual"]
    projected = prototypes.select(*dict.fromkeys([*keys, *extra_cols]))
    return bloom_lookup(projected, versions, keys).select(*extra_cols, "since")
