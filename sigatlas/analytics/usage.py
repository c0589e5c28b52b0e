"""Statistics on crate API size and type usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.analytics.reachability import republished_keys
from sigatlas.operators.joins import lookup
from sigatlas.operators.ranking import top_k
from sigatlas.operators.records import non_null_slots, normalize_generics
from sigatlas.operators.types import known_types
from sigatlas.operators.views import declared_views
from sigatlas.sources.staging import stage
from sigatlas.sources.tables import Records

# 2**13 HLL registers: exact for small counts, with a standard error of about 1.2% for large ones.
_SKETCH_BITS = 13
_PAIR_BUCKETS_PER_SHARE = 16


def crate_api_summary(records: Records) -> DataFrame:
    """Count the functions, owners, types, deprecations and re-exports of each crate."""
    fn_decl, type_decl, import_map = (
        df.withColumnRenamed("src_crate", "crate") for df in records.by_crate().values()
    )
    functions = normalize_generics(fn_decl)
    signatures = functions.groupBy("crate", "proto_qual").agg(
        F.count("*").alias("n_records"),
        F.count("deprecated").alias("n_labels"),
        F.max(F.size("arg_keys")).alias("n_args"),
    )
    is_own = F.col("decl.crate_symbol") == F.col("crate")
    types = type_decl.select("crate", "lookup_key", is_own.alias("is_own")).distinct()
    summary = signatures.groupBy("crate").agg(
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_signatures"),
        F.count_if(F.col("n_labels") > 0).alias("n_deprecated"),
        F.max("n_args").alias("max_args"),
    )
    for counts in (
        functions.groupBy("crate").agg(F.count_distinct("owner_key").alias("n_owners")),
        types.groupBy("crate").agg(
            F.count("*").alias("n_types"), F.count_if("is_own").alias("n_own_types")
        ),
        import_map.groupBy("crate").agg(
            F.count_distinct("from_type").alias("n_reexports")
        ),
    ):
        summary = summary.join(counts, "crate", "full")
    return summary.fillna(0, summary.drop("max_args").columns).select(
        "crate",
        "n_records",
        "n_signatures",
        "n_deprecated",
        "n_owners",
        "max_args",
        "n_types",
        "n_own_types",
        "n_reexports",
    )


def type_usage_ranking(
    functions: DataFrame, declarations: DataFrame, k: int = 10
) -> DataFrame:
    """Rank each crate's top `k` types by signatures that take or return them, even as elements."""
    members = declared_views(declarations).select(
        "lookup_key",
        F.size("members").alias("size"),
        F.posexplode("members").alias("place", "type"),
    )
    is_container = (F.col("place") == 0) & (F.col("size") > 1)
    crate_types = members.filter(
        ~is_container & F.col("type.crate_symbol").isNotNull()
    ).select(
        "lookup_key", "type.crate_symbol", F.col("type.lookup_key").alias("used_key")
    )
    slots = non_null_slots(functions, "proto_qual", kinds=("arg", "return"))
    usage = (
        lookup(slots, stage(crate_types), "lookup_key")
        .groupBy("crate_symbol", F.col("used_key").alias("lookup_key"), "proto_qual")
        .agg(
            *(
                F.bool_or(F.col("kind") == kind).alias(kind)
                for kind in ("arg", "return")
            )
        )
        .groupBy("crate_symbol", "lookup_key")
        .agg(
            F.count("*").alias("n_signatures"),
            F.count_if("arg").alias("n_taking"),
            F.count_if("return").alias("n_returning"),
        )
    )
    ranked = top_k(usage, ["crate_symbol"], [F.desc("n_signatures"), "lookup_key"], k)
    return ranked.select("crate_symbol", "rank", *usage.columns[1:])


def ambiguous_type_names(declarations: DataFrame, import_map: DataFrame) -> DataFrame:
    """Find unqualified names that refer to multiple types, not counting re-exported paths."""
    types = known_types(declarations).filter(F.col("symbol") != "")
    is_defining = F.col("is_republished").isNull()
    return (
        types.join(republished_keys(import_map), "lookup_key", "left")
        .groupBy("symbol")
        .agg(
            F.count_if(is_defining).alias("n_defining"),
            F.count("is_republished").alias("n_republished"),
            F.count_distinct(F.when(is_defining, F.col("crate_symbol"))).alias(
                "n_crates"
            ),
            F.min(F.when(is_defining, F.col("lookup_key"))).alias("first_key"),
        )
        .filter(F.col("n_defining") > 1)
    )


def approx_type_reach(functions: DataFrame) -> DataFrame:
    """Count each key's slots and estimate its distinct signatures and crates with HyperLogLog."""
    hashed = functions.withColumns(
        {"signatures": F.xxhash64("proto_qual"), "crates": F.xxhash64("src_crate")}
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("signatures", "crates")
    )
    slots = non_null_slots(hashed, "signatures", "crates")
    return slots.groupBy("lookup_key").agg(F.count("*").alias("n_slots"), *estimates)


def frequent_type_pairs(functions: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find (argument, return) key pairs that make up at least `1 / inverse_support` of all pairs.

    The first pass counts pairs in a fixed number of hash buckets. Only a frequent bucket can
    contain a frequent pair, so the second pass prunes most of the long tail before the shuffle.
    The resulting counts are exact.
    """
    pairs = functions.filter(F.col("return_key").isNotNull()).select(
        F.explode(F.array_distinct("arg_keys")).alias("arg_key"), "return_key"
    )
    bucket = F.pmod(
        F.hash("arg_key", "return_key"),
        F.lit(inverse_support * _PAIR_BUCKETS_PER_SHARE),
    )
    histogram = dict(pairs.groupBy(bucket).count().collect())
    total = sum(histogram.values())
    frequent_buckets = [
        bucket_id
        for bucket_id, count in histogram.items()
        if count * inverse_support >= total
    ]
    return (
        pairs.filter(bucket.isin(frequent_buckets))
        .groupBy("arg_key", "return_key")
        .agg(F.count("*").alias("approx_count"))
        .filter(F.col("approx_count") * inverse_support >= total)
    )


def signature_size_quantiles(functions: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of signature length for each crate."""
    length = F.length("proto_qual")
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(length, list(percentiles.values()))
    return functions.groupBy("src_crate").agg(
        F.count("*").alias("n_records"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        F.max(length).alias("max_size"),
    )
