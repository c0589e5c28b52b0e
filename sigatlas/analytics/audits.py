"""Data-quality reports on facts and records, run before or alongside a build."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.declarations import element_values
from sigatlas.functions.paths import OPAQUE_TYPES, UNRESOLVED_MARKER
from sigatlas.operators import flat
from sigatlas.operators.constraints import count_violations
from sigatlas.operators.joins import bloom_prefilter
from sigatlas.operators.records import (
    IDENTITY_COLUMNS,
    dedupe_records,
    non_null_slots,
    normalize_generics,
    slot_keys,
)
from sigatlas.operators.types import choose_declarations
from sigatlas.operators.views import declared_views, render_views
from sigatlas.sources.staging import stage
from sigatlas.sources.tables import Facts, Records


def find_duplicate_source_keys(
    records: Records, deduped: DataFrame | None = None
) -> DataFrame:
    """Report duplicate keys for each uniqueness `rule`. The result is empty for clean input.

    Pass `deduped` to reuse function records that have already been deduplicated.
    """

    def find_duplicates(
        rule: str, df: DataFrame, keys: list[str], detail: Column
    ) -> DataFrame:
        groups = df.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
        subject = F.col(keys[0]).alias("subject")
        return groups.select(
            F.lit(rule).alias("rule"), subject, detail.alias("detail"), "n"
        )

    if deduped is None:
        deduped = stage(
            dedupe_records(
                normalize_generics(records.fn_decl).select(*IDENTITY_COLUMNS)
            )
        )
    with_owner = deduped.filter(F.col("owner_key").isNotNull())
    # Compare the full string keys only for functions whose hashes collide.
    hashed = with_owner.withColumn(
        "claim", F.xxhash64("proto_qual", "owner_key", "owner_generics")
    )
    collisions = stage(
        hashed.groupBy("claim").count().filter(F.col("count") > 1).select("claim")
    )
    declarations = records.type_decl.filter(F.col("decl.alias").isNull()).select(
        "lookup_key", "decl"
    )
    reports = (
        find_duplicates(
            "function_identity",
            bloom_prefilter(hashed, collisions),
            ["proto_qual", "owner_key", "owner_generics"],
            F.array_join("owner_generics", ","),
        ),
        find_duplicates(
            "shared_deprecation",
            with_owner.filter(F.col("deprecated").isNotNull()),
            ["proto_qual", "owner_key", "deprecated"],
            F.col("deprecated"),
        ),
        find_duplicates(
            "type_declaration",
            dedupe_records(declarations),
            ["lookup_key"],
            F.lit(None).cast("string"),
        ),
        find_duplicates(
            "repeated_reexport",
            records.import_map,
            ["from_type", "crate_symbol"],
            F.col("crate_symbol"),
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def check_fact_constraints(facts: Facts) -> DataFrame:
    """Count the `violations` of each fact table constraint that extraction relies on."""
    ref_ids = facts.type_facts.select("ref_id").distinct()
    fn_ids = facts.fn_facts.select("fn_id")
    impl_ids = facts.impl_facts.select("impl_id")
    slots = facts.slot_facts.groupBy("fn_id", "kind", "pos", "ref_id").count()
    generics = facts.generic_facts.select("scope", "scope_id", "pos").distinct()
    functions = facts.fn_facts
    kind = F.col("item_kind")
    is_fn_scope = F.col("scope") == "fn"

    def select_foreign_keys(
        rule: str, df: DataFrame, column: Column, target: str
    ) -> DataFrame:
        return df.select(F.lit(rule), F.lit(target), column).toDF(
            "rule", "target", "id"
        )

    checks = [
        ("slot_without_type", slots.dropna(subset="ref_id"), F.col("ref_id"), "type"),
        ("slot_without_function", slots, F.col("fn_id"), "fn"),
        (
            "method_without_impl",
            functions.filter(kind == "impl_fn"),
            F.col("impl_id"),
            "impl",
        ),
        (
            "function_without_module",
            functions.filter(kind == "fn"),
            F.col("module_ref_id"),
            "type",
        ),
        (
            "impl_without_owner",
            facts.impl_facts,
            F.coalesce("trait_ref_id", "self_ref_id"),
            "type",
        ),
        (
            "generic_without_scope",
            generics.filter(is_fn_scope),
            F.col("scope_id"),
            "fn",
        ),
        (
            "generic_without_scope",
            generics.filter(~is_fn_scope),
            F.col("scope_id"),
            "impl",
        ),
    ]
    foreign_keys = reduce(
        DataFrame.union, (select_foreign_keys(*check) for check in checks)
    )
    targets = {"type": ref_ids, "fn": fn_ids, "impl": impl_ids}
    target_ids = reduce(
        DataFrame.union, (ids.select(F.lit(name), "*") for name, ids in targets.items())
    )
    dangling = (
        foreign_keys.groupBy("rule", "target", "id")
        .count()
        .join(target_ids.toDF("target", "id"), ["target", "id"], "left_anti")
    )
    counts_by_rule = {
        rule: F.when(F.col("rule") == rule, F.col("count")) for rule, *_ in checks
    }
    return count_violations(
        slots,
        slot_repeated=F.col("count") - 1,
        slot_kind=(~F.col("kind").isin("arg", "return")).cast("int"),
        slot_unresolved=F.col("ref_id").isNull().cast("int"),
    ).unionByName(count_violations(dangling, **counts_by_rule))


def find_dangling_type_references(records: Records) -> DataFrame:
    """Find referenced keys, by `role`, that a build would drop for lack of a usable declaration."""
    slots = non_null_slots(normalize_generics(records.fn_decl), "src_crate")
    reexports = records.import_map.select("crate_symbol", "from_type", "to_type")
    reexport_keys = reexports.unpivot("crate_symbol", None, "kind", "lookup_key")
    references = (
        slots.unionByName(reexport_keys.withColumnRenamed("crate_symbol", "src_crate"))
        .groupBy("lookup_key", F.col("kind").alias("role"))
        .agg(
            F.count("*").alias("n_references"),
            F.count_distinct("src_crate").alias("n_crates"),
        )
    )

    keys = F.posexplode(F.concat(F.array("lookup_key"), element_values("lookup_key")))
    exploded_keys = records.type_decl.select(
        "decl.alias", keys.alias("place", "lookup_key")
    )
    is_declaration = F.col("place") == 0
    key_status = exploded_keys.groupBy("lookup_key").agg(
        F.bool_or(is_declaration & F.col("alias").isNull()).alias("is_usable"),
        F.when(F.bool_or(is_declaration), "alias_only")
        .otherwise("element_only")
        .alias("problem"),
    )
    return (
        references.join(key_status, "lookup_key", "left")
        .fillna({"is_usable": False, "problem": "undeclared"})
        .filter(~F.col("is_usable"))
        .select("lookup_key", "role", "problem", "n_references", "n_crates")
    )


def unresolved_type_report(functions: DataFrame) -> DataFrame:
    """Count the records in each crate that have unresolved types, opaque types or no owner."""
    keys = F.array_join(slot_keys(), " ")
    issues = {
        "n_unresolved": keys.contains(UNRESOLVED_MARKER),
        "n_opaque": reduce(or_, (keys.contains(marker) for marker in OPAQUE_TYPES)),
        "n_ownerless": F.col("owner_key").isNull(),
    }
    is_resolved = ~reduce(or_, issues.values())
    return functions.groupBy("src_crate").agg(
        F.count("*").alias("n_records"),
        *(F.count_if(condition).alias(name) for name, condition in issues.items()),
        (F.count_if(is_resolved) / F.count("*")).alias("resolved_share"),
    )


def reconcile_signatures(functions: DataFrame, type_decl: DataFrame) -> DataFrame:
    """Compare each function's recorded signature with its rendering in the flat catalogue."""
    rendered_views = stage(render_views(declared_views(choose_declarations(type_decl))))
    recorded = F.col("proto_qual")
    rendered = F.col("qual_symbol")
    match_status = (
        F.when(rendered.isNull(), "dropped")
        .when(F.col("lost_slots") > 0, "lost_slots")
        .when(recorded == rendered, "same")
        .when(
            F.replace(recorded, F.lit(" ")) == F.replace(rendered, F.lit(" ")),
            "spacing",
        )
        .otherwise("respelled")
    )
    return flat.render_prototypes(functions, rendered_views).select(
        recorded, rendered, "lost_slots", match_status.alias("verdict")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    row_counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, row_counts)
