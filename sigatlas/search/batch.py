"""Batch evaluation of logged search requests.

Requests are never joined directly to matching functions, because an empty request matches nearly
all of them. Instead, each function is exploded into the few phrase pairs that match it, the pairs
are pre-aggregated, and each request joins to a bounded number of aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.concurrency import run_concurrently
from sigatlas.operators.blocks import lookup_links, task_count
from sigatlas.operators.joins import fits_broadcast, lookup, bloom_prefilter
from sigatlas.operators.ranking import top_k
from sigatlas.search.index import Tables
from sigatlas.search.signatures import type_locations
from sigatlas.sources.staging import stage, stage_compact

Partitioner = Callable[[DataFrame], DataFrame]

# A request's bitmask is 1 ORed with its extra categories' bits. Nominal usages match every mask.
_CATEGORY_BITS = {"slice": 2, "tuple": 4}
_NOMINAL_BITS = 7


def phrases() -> Column:
    """Combine a search's argument and return type names into a composite key."""
    return F.struct("arg_phrase", "return_phrase").alias("phrases")


def _category_bits(category_column: str, default: int) -> Column:
    bits = (
        F.when(F.col(category_column) == name, bit)
        for name, bit in _CATEGORY_BITS.items()
    )
    return F.coalesce(*bits, F.lit(default))


def _prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and derive their `phrases` key and argument and return bitmasks."""

    def category_mask(prefix: str) -> Column:
        first, second = (_category_bits(f"{prefix}_cat{n}", default=0) for n in (1, 2))
        return first.bitwiseOR(second).bitwiseOR(1)

    return requests.select(
        "request_id",
        "crate",
        phrases(),
        category_mask("arg").alias("arg_accepts"),
        category_mask("ret").alias("return_accepts"),
    ).distinct()


def _categories_match() -> Column:
    arg_matches = F.col("arg_bits").bitwiseAND(F.col("arg_accepts")) != 0
    return arg_matches & (F.col("return_bits").bitwiseAND(F.col("return_accepts")) != 0)


def _matching_total(count: Column) -> Column:
    return F.coalesce(F.sum(F.when(_categories_match(), count)), F.lit(0))


def _function_partitioner(catalog: Tables) -> Partitioner:
    """Return a function that co-partitions tables by `prototype_id`, with bounded partition size."""
    num_partitions = task_count(catalog["prototype"])
    return lambda df: df.repartition(num_partitions, "prototype_id")


def _search_terms(catalog: Tables, partitioner: Partitioner) -> DataFrame:
    """Collect each function's argument and return search terms; a null phrase is a wildcard."""
    type_names = catalog["type_symbol"].select("id", "symbol").toDF("type_id", "phrase")
    usage_bits = _category_bits("category", _NOMINAL_BITS).alias("bits")
    links = catalog["prototype_type_ref"]
    links = links if fits_broadcast(type_names) else stage_compact(links)
    named_links = lookup_links(links, type_names, "type_id")
    usages = (
        partitioner(named_links.select("prototype_id", "kind", "phrase", usage_bits))
        .groupBy("prototype_id", "kind", "phrase")
        .agg(F.bit_or("bits").alias("bits"))
    )

    def collect_terms(kind: str) -> Column:
        is_kind = F.col("kind") == kind
        bits = F.bit_or(F.when(is_kind, F.col("bits")))
        wildcard = F.struct(
            F.lit(None).cast("string").alias("phrase"), bits.alias("bits")
        )
        named_terms = F.collect_list(F.when(is_kind, F.struct("phrase", "bits")))
        return F.when(bits.isNotNull(), F.concat(named_terms, F.array(wildcard))).alias(
            f"{kind}_terms"
        )

    return (
        usages.groupBy("prototype_id")
        .agg(collect_terms("arg"), collect_terms("return"))
        .dropna()
    )


def _phrase_pairs(functions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode to one row per function and `phrases` pair; return terms are few, limiting fan-out."""
    arguments = functions.select(
        "*", F.inline("arg_terms").alias("arg_phrase", "arg_bits")
    )
    pairs = arguments.select(
        "*", F.inline("return_terms").alias("return_phrase", "return_bits")
    )
    return pairs.select(phrases(), "arg_bits", "return_bits", *extra_columns)


def _owner_scopes(catalog: Tables) -> DataFrame:
    """List the crates each type is visible from, plus a null crate as a wildcard.

    A type is visible from its own crate and any crate that re-exports it. Types without a crate
    are visible everywhere and are omitted.
    """
    type_crates = stage(
        type_locations(catalog, "crate").select("type_id", "crate_symbol")
    )
    edges = lookup(
        catalog["type_import_map"],
        type_crates.toDF("to_type_id", "crate"),
        "to_type_id",
    )
    reexports = edges.select(F.col("from_type_id").alias("type_id"), "crate").distinct()
    scopes = (
        reexports.join(type_crates, "type_id", "left_semi")
        .union(type_crates)
        .union(type_crates.select("type_id", F.lit(None)))
    )
    return stage(scopes.distinct().withColumn("is_confined", F.lit(True)))


def _matches_per_owner(catalog: Tables, searches: DataFrame) -> DataFrame:
    """Count functions by phrase pair, category bits and owner `type_id` (null if no owner)."""
    partitioner = _function_partitioner(catalog)
    # All contexts of an owner have the same names and re-exports, so any one of them is enough.
    owners = partitioner(catalog["prototype_owner_ref"]).groupBy("prototype_id")
    owners = owners.agg(F.min("owner_type_id").alias("type_id"))
    functions = _search_terms(catalog, partitioner).join(owners, "prototype_id", "left")
    pairs = _phrase_pairs(functions, "type_id")
    candidate_pairs = bloom_prefilter(pairs, searches.select("phrases").distinct())
    return stage(candidate_pairs.groupBy(*pairs.columns).count())


def batch_search_counts(catalog: Tables, requests: DataFrame) -> DataFrame:
    """Count each request's structured catalog matches, in total and with an owner in its crate."""
    searches = stage(_prepare_requests(requests))
    # Each request looks up its phrase totals (keyed by a null crate) and its own crate's counts.
    probes = searches.withColumn("any_crate", F.col("crate").isNull()).withColumn(
        "crate", F.explode(F.array_distinct(F.array(F.lit(None), "crate")))
    )
    join_key = F.struct("phrases", "crate").alias("cell")
    probes = probes.select(
        join_key, "request_id", "any_crate", "arg_accepts", "return_accepts"
    )

    owner_counts, scopes = run_concurrently(
        requests.sparkSession,
        lambda: _matches_per_owner(catalog, searches),
        lambda: _owner_scopes(catalog),
    )
    scoped_counts = lookup_links(owner_counts, scopes, "type_id", "left").select(
        "*", join_key
    )

    def sum_where_not_null(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), F.col("count")).otherwise(0))

    counts_by_key = (
        bloom_prefilter(scoped_counts, probes.select("cell").distinct())
        .groupBy("cell", "arg_bits", "return_bits")
        .agg(
            F.sum("count").alias("n"),
            sum_where_not_null("type_id").alias("n_owned"),
            sum_where_not_null("is_confined").alias("n_confined"),
        )
    )

    is_total = F.col("cell.crate").isNull()
    in_crate_count = (
        F.when(~is_total, F.col("n"))
        .when(F.col("any_crate"), F.col("n_owned"))
        .otherwise(F.col("n_owned") - F.col("n_confined"))
    )
    return (
        lookup(probes, stage(counts_by_key), "cell", "left")
        .groupBy("request_id")
        .agg(
            _matching_total(F.when(is_total, F.col("n"))).alias("n_matches"),
            _matching_total(in_crate_count).alias("n_in_crate"),
        )
    )


def batch_search_top(catalog: Tables, requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` shortest matching flat catalog signatures in each request's crate.

    Functions are first ranked by length alone. The `k` shortest signatures must be among those
    with the `k` smallest lengths, so the text is fetched only for these candidates.
    """
    join_key = F.struct("phrases", "crate").alias("cell")
    searches = _prepare_requests(requests).select(
        join_key, "request_id", "arg_accepts", "return_accepts"
    )
    searches = stage(searches)
    requested_keys = stage(searches.select("cell").distinct())
    partitioner = _function_partitioner(catalog)

    crate_names = (
        catalog["crate_symbol"].select("id", "symbol").toDF("crate_id", "crate")
    )
    crates = partitioner(
        lookup(catalog["prototype_crate_ref"], crate_names, "crate_id")
    )
    crates = crates.groupBy("prototype_id").agg(F.collect_list("crate").alias("crates"))
    signatures = catalog["prototype"].select(
        F.col("id").alias("prototype_id"), "qual_symbol"
    )
    lengths = partitioner(
        signatures.select("prototype_id", F.length("qual_symbol").alias("length"))
    )
    crates_with_wildcard = F.concat(
        F.coalesce("crates", F.array()), F.array(F.lit(None))
    )
    functions = (
        _search_terms(catalog, partitioner)
        .join(lengths, "prototype_id")
        .join(crates, "prototype_id", "left")
        .withColumn("crate", F.explode(crates_with_wildcard))
    )
    pairs = _phrase_pairs(functions, "crate", "length", "prototype_id")
    pairs = bloom_prefilter(
        pairs.withColumn("cell", join_key).drop("phrases", "crate"), requested_keys
    )
    candidate_keys = ["cell", "arg_bits", "return_bits"]
    candidates = stage(top_k(pairs, candidate_keys, ["length"], k).drop("rank"))
    candidate_signatures = lookup(
        candidates,
        stage(bloom_prefilter(signatures, candidates.select("prototype_id"))),
        "prototype_id",
    )

    def select_shortest(df: DataFrame, *keys: str) -> DataFrame:
        projected = df.select(*keys, "length", "qual_symbol")
        return top_k(projected, keys, ["length", "qual_symbol"], k).distinct()

    search_keys = ["cell", "arg_accepts", "return_accepts"]
    search_candidates = (
        searches.select(*search_keys)
        .distinct()
        .join(select_shortest(candidate_signatures, *candidate_keys), "cell")
    )
    results = stage(
        select_shortest(search_candidates.filter(_categories_match()), *search_keys)
    )
    return lookup(searches, results, search_keys).select(
        "request_id", "rank", "qual_symbol"
    )


def build_answer_index(catalog: Tables) -> DataFrame:
    """Precompute match counts and the first match for every phrase pair that has matches."""
    signatures = catalog["prototype"].select(
        F.col("id").alias("prototype_id"), "qual_symbol"
    )
    functions = (
        _search_terms(catalog, _function_partitioner(catalog))
        .join(signatures, "prototype_id")
        .join(catalog["deprecated_prototype_ref"], "prototype_id", "left")
    )
    return (
        _phrase_pairs(functions, "qual_symbol", "deprecated_id")
        .groupBy("phrases", "arg_bits", "return_bits")
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if(F.col("deprecated_id").isNull()).alias("n_live"),
            F.min("qual_symbol").alias("first_match"),
        )
    )


def answer_requests(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's total and non-deprecated match counts and its first match.

    `index` is the output of `build_answer_index`.
    """
    return (
        lookup(_prepare_requests(requests), index, "phrases", "left")
        .groupBy("request_id")
        .agg(
            *(
                _matching_total(F.col(name)).alias(name)
                for name in ("n_matches", "n_live")
            ),
            F.min(F.when(_categories_match(), F.col("first_match"))).alias(
                "first_match"
            ),
        )
    )
