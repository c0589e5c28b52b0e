"""Determine which functions are callable starting from primitive types only.

Each call makes its return type available as an argument to other functions. If no chain of calls
can produce a function's arguments, it is dead API or depends on an unexported constructor.
Keys are encoded as integer ids because every round rewrites the pending calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.paths import UNRESOLVED_MARKER
from sigatlas.functions.text import fingerprint
from sigatlas.operators.blocks import task_count
from sigatlas.operators.derivation import forward_chain
from sigatlas.operators.joins import lookup
from sigatlas.operators.records import generic_names
from sigatlas.operators.types import known_types
from sigatlas.sources.staging import stage, stage_compact


def _build_rules(
    df: DataFrame, head: str, premises: Column | str, takes_round: bool
) -> DataFrame:
    return df.select(head, premises, F.lit(takes_round)).toDF(
        "head", "needs", "takes_round"
    )


def _build_type_rules(declarations: DataFrame, types: DataFrame) -> DataFrame:
    """Build base facts for primitives and rules to construct and destructure slices and tuples."""
    elements = F.slice("members.lookup_key", 2, F.size("members"))
    containers = declarations.filter(F.size("members") > 1).select(
        "lookup_key", F.array_distinct(elements).alias("elements")
    )
    is_builtin = F.col("crate_symbol").isNull() & ~F.col("lookup_key").contains(
        UNRESOLVED_MARKER
    )
    primitives = types.filter(is_builtin).join(containers, "lookup_key", "left_anti")
    container_elements = containers.withColumn("element", F.explode("elements"))
    return (
        _build_rules(containers, "lookup_key", "elements", takes_round=False)
        .union(
            _build_rules(
                container_elements, "element", F.array("lookup_key"), takes_round=False
            )
        )
        .union(_build_rules(primitives, "lookup_key", F.array(), takes_round=False))
    )


def _explode_rule_keys(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row for its head, even if null, and one per distinct premise."""
    keys = F.concat(F.array("head"), F.coalesce(F.array_distinct("needs"), F.array()))
    exploded = rules.select("*", F.posexplode(keys).alias("place", "lookup_key"))
    is_head = (F.col("place") == 0).alias("is_head")
    return exploded.select("rule", "takes_round", "generics", is_head, "lookup_key")


def _assign_key_ids(rules: DataFrame, types: DataFrame) -> DataFrame:
    """Map each `lookup_key` in the rules to an integer id (`key`) and its `symbol`, if any."""
    distinct_keys = _explode_rule_keys(rules).select("lookup_key").dropna().distinct()
    with_symbols = distinct_keys.join(
        types.select("lookup_key", "symbol"), "lookup_key", "left"
    )
    return stage_compact(
        with_symbols.withColumn("key", F.monotonically_increasing_id())
    )


def _encode_rules(rules: DataFrame, key_ids: DataFrame) -> DataFrame:
    """Encode `head` and `needs` as ids, dropping generic premises, which any type satisfies."""
    is_generic = F.array_contains("generics", F.col("symbol")).eqNullSafe(True)
    is_head, key = F.col("is_head"), F.col("key")
    encoded = lookup(_explode_rule_keys(rules), key_ids, "lookup_key", "left").filter(
        is_head | ~is_generic
    )
    by_rule = encoded.repartition(task_count(rules), "rule").groupBy(
        "rule", "takes_round"
    )
    premises = F.sort_array(F.collect_list(F.when(~is_head, key))).alias("needs")
    return stage_compact(
        by_rule.agg(F.max(F.when(is_head, key)).alias("head"), premises)
    )


def _outcomes(calls: DataFrame, key_ids: DataFrame, available: DataFrame) -> DataFrame:
    """Return each rule's `missing` premises or, if none, the first `round` with all available."""
    missing_key = F.when(F.col("round").isNull(), F.col("lookup_key")).alias("lacking")
    key_status = stage(
        key_ids.join(available, "key", "left").select("key", "round", missing_key)
    )
    premises = calls.select("rule", F.explode_outer("needs").alias("key"))
    missing = F.collect_list("lacking")
    ready_round = F.when(F.size(missing) == 0, F.coalesce(F.max("round"), F.lit(1)))
    joined = lookup(premises, key_status, "key", "left").repartition("rule")
    return joined.groupBy("rule").agg(
        missing.alias("missing"), ready_round.alias("round")
    )


def callable_functions(functions: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return, per crate and signature, the `first_round` in which it is callable, or else the
    argument keys that never become available (`missing_keys`).

    Each round calls every function whose arguments are available, including deprecated ones. Their
    return types become available to all crates in the next round.
    """
    rule_columns = {
        "generics": F.array_union("owner_generics", generic_names()),
        "needs": F.col("arg_keys"),
        "head": F.col("return_key"),
    }
    call_hash = fingerprint(*rule_columns).alias("call")
    functions = functions.withColumns(rule_columns)
    declarations = stage(declarations)
    types = stage(known_types(declarations))
    call_rules = (
        functions.select(*rule_columns)
        .distinct()
        .withColumn("takes_round", F.lit(True))
    )
    rules = call_rules.unionByName(
        _build_type_rules(declarations, types), allowMissingColumns=True
    )
    rules = stage_compact(rules.withColumn("rule", F.monotonically_increasing_id()))
    key_ids = _assign_key_ids(rules, types)
    encoded = _encode_rules(rules, key_ids)
    outcomes = _outcomes(
        encoded.filter("takes_round"), key_ids, forward_chain(encoded.dropna())
    )
    outcomes = stage(
        outcomes.join(rules.select("rule", call_hash), "rule").drop("rule")
    )

    with_outcomes = lookup(
        functions.select("src_crate", "proto_qual", call_hash), outcomes, "call"
    )
    first_round = F.min("round")
    missing = F.sort_array(F.collect_set("key"))
    return (
        with_outcomes.repartition("src_crate", "proto_qual")
        .withColumn("key", F.explode_outer("missing"))
        .groupBy("src_crate", "proto_qual")
        .agg(
            first_round.alias("first_round"),
            F.when(first_round.isNull(), missing)
            .otherwise(F.array())
            .alias("missing_keys"),
        )
    )
