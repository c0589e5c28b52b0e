"""Find types that have the same roles in signatures, to suggest as related searches.

A *role* is a context in which a type occurs: the return type of `parse_*` functions, an argument
to the methods of a given owner, or the owner of functions that return a given type. A type's weight
in a role increases with its frequency in that role and with its lift, so that ubiquitous types are
not similar to everything. It decreases with the number of types that share the role. Generic
parameters are not searchable types and are excluded.

The similarity of two types is the maximum product of their weights over all shared roles. Under
this measure a type's nearest neighbours are always among the top-weighted types of its roles, so
the search is exact and runs in linear time. Types and roles are encoded as integer ids that
preserve lexicographic order, and only the final neighbours are decoded to strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.functions.paths import OPAQUE_TYPES, UNRESOLVED_MARKER, last_segment
from sigatlas.functions.text import split_function_name
from sigatlas.operators.blocks import lookup_by_block, task_count
from sigatlas.operators.joins import lookup
from sigatlas.operators.numbering import assign_ids
from sigatlas.operators.ranking import first_per_key, top_k
from sigatlas.operators.records import non_null_slots, generic_names
from sigatlas.sources.staging import stage, stage_compact

# Kinds and relation phrases are sorted lexicographically. A `role_id` packs the role prefix index
# into the high bits and the partner id into the low bits.
_KINDS = ["arg", "owner", "return"]
_RELATIONS = {"verb": "named", "owner": "owned by", "return": "returning"}
_ROLE_PREFIXES = [
    f"{kind} of functions {phrase} "
    for kind in _KINDS
    for phrase in _RELATIONS.values()
]
_PARTNER_BITS = 48


def _build_name_index(functions: DataFrame, type_decl: DataFrame) -> DataFrame:
    """Assign each type key and verb (`lookup_key`) an `id` in sort order and an `is_type` flag."""
    key = F.col("lookup_key")
    is_concrete = ~key.contains(UNRESOLVED_MARKER) & ~key.isin(*OPAQUE_TYPES)
    slots = non_null_slots(
        functions.withColumn("generics", generic_names()), "generics"
    )
    is_parameter = F.array_contains("generics", last_segment(key)).eqNullSafe(True)
    occurrences = (
        type_decl.select(
            key, is_concrete.alias("is_concrete"), F.lit(False).alias("is_parameter")
        )
        .union(slots.select(key, F.lit(False), is_parameter))
        .union(functions.select("verb", F.lit(False), F.lit(False)))
    )
    is_type = (F.bool_or("is_concrete") & ~F.bool_or("is_parameter")).alias("is_type")
    return assign_ids(
        occurrences.filter(key.isNotNull()).groupBy(key).agg(is_type), [key]
    )


def _count_type_roles(functions: DataFrame, name_index: DataFrame) -> DataFrame:
    """Count the signatures for each (`type_id`, `role_id`) pair."""
    n_tasks = task_count(functions)
    sort_cols = ("owner_key", "proto_qual")
    distinct_args = F.array_distinct("arg_keys").alias("arg_keys")
    signatures = functions.select(*sort_cols, "verb", "return_key", distinct_args)
    ordered = (
        signatures.repartitionByRange(n_tasks, *sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
    )
    with_ids = ordered.withColumn("signature", F.monotonically_increasing_id())
    with_ids = stage_compact(with_ids.drop("proto_qual"))
    verbs = with_ids.select("signature", F.lit("verb"), "verb")
    slots = non_null_slots(with_ids, "signature").union(verbs)

    kind = F.col("kind")
    window = Window.partitionBy("signature", "block")
    partner_cols = {
        name: F.max(F.when(kind == name, F.col("id"))).over(window)
        for name in _RELATIONS
    }

    def encode_role(relation_index: int, partner_kind: str) -> Column:
        prefix_index = (F.array_position(F.lit(_KINDS), kind) - 1) * len(
            _RELATIONS
        ) + relation_index
        return F.when(
            kind != partner_kind,
            F.shiftleft(prefix_index, _PARTNER_BITS) + F.col(partner_kind),
        )

    role_ids = F.array(*(encode_role(*relation) for relation in enumerate(_RELATIONS)))
    return (
        lookup_by_block(slots, name_index, "lookup_key", "signature", n_tasks)
        .withColumns(partner_cols)
        .filter(F.col("is_type") & (kind != "verb"))
        .select(F.col("id").alias("type_id"), F.explode(role_ids).alias("role_id"))
        .dropna()
        .groupBy("type_id", "role_id")
        .agg(F.count("*").alias("n_signatures"))
    )


def _compute_role_weights(type_roles: DataFrame, role_stats: DataFrame) -> DataFrame:
    """Return the `weight` of each (`type_id`, `role_id`) pair, with the role's `n_holders`."""
    count = F.col("n_signatures")
    type_totals = stage(
        type_roles.groupBy("type_id").agg(F.sum(count).alias("type_total"))
    )
    total = type_totals.agg(F.sum("type_total")).first()[0]
    lift = count / F.col("type_total") * total / F.col("role_total")
    # Round so that floating-point error in the logarithms does not affect the ranking.
    weight = F.round(F.log1p(count) * F.log1p(lift) / F.log1p("n_holders"), 4).alias(
        "weight"
    )
    with_totals = lookup(
        lookup(type_roles, role_stats, "role_id"),
        type_totals,
        "type_id",
        like=type_roles,
    )
    return with_totals.select("type_id", "role_id", weight, "n_holders")


def _compute_score_lower_bounds(
    weights: DataFrame, top_types: DataFrame, k: int
) -> DataFrame:
    """Compute a lower bound (`floor`) on the `k`-th best neighbour score of each `type_id`.

    The bound comes from the type's highest-weighted role that has at least `k` other types.
    """
    roles_by_type = weights.filter(F.col("n_holders") > k).groupBy("type_id")
    best_roles = roles_by_type.agg(
        F.max_by("role_id", "weight").alias("role_id"), F.max("weight").alias("own")
    )
    cutoff_weights = top_types.filter(F.col("rank") == k + 1).select(
        "role_id", "weight"
    )
    lower_bound = (F.col("own") * F.col("weight")).alias("floor")
    return stage(
        lookup(stage(best_roles), cutoff_weights, "role_id").select(
            "type_id", lower_bound
        )
    )


def related_types(functions: DataFrame, type_decl: DataFrame, k: int = 5) -> DataFrame:
    """Return each declared type's `k` nearest neighbours, with their `score` and `shared_role`."""
    functions = functions.withColumn("verb", F.get(split_function_name("proto"), 0))
    name_index = _build_name_index(functions, type_decl)
    type_roles = stage_compact(_count_type_roles(functions, name_index))
    role_stats = type_roles.groupBy("role_id").agg(
        F.count("*").alias("n_holders"), F.sum("n_signatures").alias("role_total")
    )
    weights = stage_compact(
        _compute_role_weights(
            type_roles, stage(role_stats.filter(F.col("n_holders") > 1))
        )
    )

    # Keep the top k + 1 types per role, because self-matches are excluded.
    type_weights = weights.drop("n_holders")
    top_types = stage_compact(
        top_k(type_weights, ["role_id"], [F.desc("weight"), "type_id"], k + 1)
    )
    related = top_types.drop("rank").toDF("related_id", "role_id", "related_weight")
    with_bounds = lookup(
        type_weights,
        _compute_score_lower_bounds(weights, top_types, k),
        "type_id",
        "left",
    )
    candidates = (
        lookup(with_bounds, related, "role_id", like=type_weights)
        .filter(F.col("type_id") != F.col("related_id"))
        .withColumn("score", F.col("weight") * F.col("related_weight"))
        .filter(F.col("floor").isNull() | (F.col("score") >= F.col("floor")))
        .select("type_id", "related_id", "role_id", "score")
    )
    pairs = first_per_key(
        candidates, ["type_id", "related_id"], [-F.col("score"), "role_id"]
    )
    nearest = stage_compact(
        top_k(pairs, ["type_id"], [F.desc("score"), "related_id"], k)
    )
    nearest = decoded = nearest.withColumn(
        "partner_id", F.col("role_id") % (1 << _PARTNER_BITS)
    )
    id_to_name_cols = {
        "partner_id": "partner",
        "related_id": "related_key",
        "type_id": "lookup_key",
    }
    for id_col, name_col in id_to_name_cols.items():
        decoded = lookup(
            decoded,
            name_index.drop("is_type").toDF(id_col, name_col),
            id_col,
            like=nearest,
        )
    role_prefix = F.lit(_ROLE_PREFIXES)[
        F.shiftright("role_id", _PARTNER_BITS).cast("int")
    ]
    shared_role = F.concat(role_prefix, "partner").alias("shared_role")
    return decoded.select("lookup_key", "rank", "related_key", "score", shared_role)
