"""Search for functions by argument and return type, resolving type paths for a given crate.

`catalog` maps table names to the structured catalog's tables, whether stored, restored or derived.
A stored catalog also has the `search.index` tables, which let searches skip irrelevant data.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.concurrency import run_concurrently
from sigatlas.functions.paths import SYMBOL_FIELDS
from sigatlas.operators.blocks import lookup_by_block, task_count
from sigatlas.operators.joins import fits_broadcast, lookup, bloom_prefilter
from sigatlas.operators.numbering import assign_ids
from sigatlas.search.index import (
    FUNCTION_ID_COLUMNS,
    TYPE_ID_COLUMNS,
    Tables,
    prune_by_id_ranges,
    find_name_usages,
)
from sigatlas.sources.clustering import IdSet
from sigatlas.sources.staging import stage, stage_compact

# Results with up to this many functions are numbered in a single task, which saves four jobs.
SHORT_ANSWER = 50_000
_DETAILS_PER_TASK = 600_000


def _union_all(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name; grouping the result joins them in a single shuffle."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def type_locations(catalog: Tables, level: str) -> DataFrame:
    """Look up the `module` or `crate` name for each type id that has one."""
    names = (
        catalog[f"{level}_symbol"]
        .select("id", "symbol")
        .toDF(f"{level}_id", f"{level}_symbol")
    )
    return lookup(catalog[f"type_{level}_ref"], names, f"{level}_id").drop(
        f"{level}_id"
    )


def _visible_from(crate: str | None, crate_column: str = "crate_symbol") -> Column:
    """Test visibility from `crate`; types without a crate, such as primitives, always pass."""
    if crate is None:
        return F.lit(True)
    return F.col(crate_column).isNull() | (F.col(crate_column) == crate)


def named_types(catalog: Tables) -> DataFrame:
    """Return each type `id` with its symbol, module and crate."""
    symbols = catalog["type_symbol"].withColumnRenamed("id", "type_id")
    attributes = _union_all(
        symbols, type_locations(catalog, "module"), type_locations(catalog, "crate")
    )
    by_type = attributes.groupBy(F.col("type_id").alias("id"))
    return stage(by_type.agg(*(F.max(name).alias(name) for name in SYMBOL_FIELDS)))


def own_paths(types: DataFrame) -> DataFrame:
    """Map each named type to itself, with priority 1."""
    ids = (F.col("id").alias(name) for name in ("type_id", "mapped_type_id"))
    return types.select(*ids, *SYMBOL_FIELDS, F.lit(1).alias("priority"))


def reexported_paths(
    types: DataFrame, type_import_map: DataFrame, crate: str | None
) -> DataFrame:
    """Map each named type to its re-exports in `crate`, with priority 0.

    A re-export without a module or crate falls back to that of its source type. `target_crate`
    holds the re-export's own crate, with no fallback.
    """
    visible_types = types.filter(_visible_from(crate)).select(
        F.col("id").alias("mapped_type_id"), F.struct(*SYMBOL_FIELDS).alias("target")
    )
    edges = type_import_map.select("from_type_id", "to_type_id").toDF(
        "type_id", "mapped_type_id"
    )
    edges = stage(edges)
    candidate_targets = stage(
        bloom_prefilter(visible_types, edges.select("mapped_type_id"))
    )
    targets = stage(lookup(edges, candidate_targets, "mapped_type_id"))
    sources = bloom_prefilter(
        types.select(F.col("id").alias("type_id"), *SYMBOL_FIELDS),
        targets.select("type_id"),
    )
    return lookup(targets, stage(sources), "type_id").select(
        "type_id",
        "mapped_type_id",
        *(F.coalesce(f"target.{name}", name).alias(name) for name in SYMBOL_FIELDS),
        F.lit(0).alias("priority"),
        F.col("target.crate_symbol").alias("target_crate"),
    )


def mapped_types(
    types: DataFrame, type_import_map: DataFrame, crate: str | None
) -> DataFrame:
    """Map each named type to its re-exports in `crate`, falling back to its own path."""
    reexports = reexported_paths(types, type_import_map, crate).drop("target_crate")
    source_ids = reexports.select("type_id").distinct()
    return reexports.unionByName(
        own_paths(types).join(source_ids, "type_id", "left_anti")
    )


def filter_by_type(
    catalog: Tables, kind: str, name: str | None, categories: Sequence[str | None] = ()
) -> DataFrame:
    """Return the `prototype_id` of functions with an `arg` or `return` of that short type name.

    The type must be indexed as nominal or under one of the extra `categories`. A null name
    matches any type. This works on the flat catalog too, which also indexes elements.
    """
    return _find_usages(catalog, kind, name, categories).distinct()


def _is_use(kind: str, categories: Sequence[str | None]) -> Column:
    return (F.col("kind") == kind) & F.col("category").isin(
        "nominal", *filter(None, categories)
    )


def _find_usages(
    catalog: Tables, kind: str, name: str | None, categories: Sequence
) -> DataFrame:
    if name is not None and "name_index" in catalog:
        return (
            find_name_usages(catalog, name)
            .filter(_is_use(kind, categories))
            .select("prototype_id")
        )
    usages = catalog["prototype_type_ref"].filter(_is_use(kind, categories))
    if name is not None:
        matching_types = catalog["type_symbol"].filter(F.col("symbol") == name)
        type_ids = stage(matching_types.select(F.col("id").alias("type_id")))
        usages = lookup(usages, type_ids, "type_id", "left_semi")
    return usages.select("prototype_id")


def matching_ids(
    catalog: Tables,
    arg_type: str | None = None,
    arg_categories: Sequence[str | None] = (),
    return_type: str | None = None,
    return_categories: Sequence[str | None] = (),
) -> DataFrame:
    """Return the `prototype_id` of functions that match both the argument and return filters.

    Both filters always apply, so a function with no arguments or no return type never matches.
    """
    arg_matches = filter_by_type(catalog, "arg", arg_type, arg_categories)
    return arg_matches.intersect(
        _find_usages(catalog, "return", return_type, return_categories)
    )


def display_types(paths: DataFrame, crate: str | None) -> DataFrame:
    """Choose the display names for each `type_id` as a slot item and as an owner.

    `as_item` uses the first path with the lowest `priority` value. `as_owner` uses the first such
    path visible from `crate`, or is null if there is none; its first field is its precedence.
    """
    is_visible = _visible_from(crate)
    owner = F.struct(
        (-F.col("priority")).alias("precedence"), "mapped_type_id", *SYMBOL_FIELDS
    )
    owner_sort_key = F.struct("priority", ~is_visible, "mapped_type_id")
    return stage(
        paths.groupBy("type_id").agg(
            F.min_by(
                F.struct(*SYMBOL_FIELDS), F.struct("priority", "mapped_type_id")
            ).alias("as_item"),
            F.min_by(F.when(is_visible, owner), owner_sort_key).alias("as_owner"),
        )
    )


def _best_owner() -> Column:
    """Aggregate a function's owner links to the names and generics of the first visible one."""
    names = (F.col("as_owner")[name].alias(name) for name in SYMBOL_FIELDS)
    precedence = F.when(F.col("generic_args").isNotNull(), F.col("as_owner"))
    return F.min_by(F.struct(*names, "generic_args"), precedence).alias("owner")


def _item() -> Column:
    return F.struct(F.col("item_index").alias("index"), "as_item.*").alias("item")


def resolve_owners(owner_links: DataFrame, display_df: DataFrame) -> DataFrame:
    """Resolve the `owner` of each function in `prototype_owner_ref`; null if it is not visible."""
    links = lookup(
        owner_links.withColumnRenamed("owner_type_id", "type_id"), display_df, "type_id"
    )
    return links.groupBy("prototype_id").agg(_best_owner())


def _list_id() -> Column:
    """Key a list of type ids by its first id, since each context belongs to one declaration."""
    return F.col("type_ids")[0]["id"].alias("list_id")


def _explode_type_ids() -> Column:
    return F.inline("type_ids").alias("type_id", "item_index")


def item_lists(slots: DataFrame, display_df: DataFrame) -> DataFrame:
    """Collect the display names (`items`) for each distinct list of `type_ids` in the slots."""
    entries = (
        slots.select(_list_id(), _explode_type_ids())
        .distinct()
        .join(display_df, "type_id")
    )
    items = F.sort_array(F.collect_list(_item())).alias("items")
    return stage(entries.groupBy("list_id").agg(items))


def nest_items(slots: DataFrame, items_by_list: DataFrame) -> DataFrame:
    """Replace the `type_ids` of argument or return rows with their `items` from `item_lists`."""
    keyed_slots = slots.select("*", _list_id()).drop("type_ids")
    return lookup(keyed_slots, items_by_list, "list_id").drop("list_id")


def lookup_deprecation(catalog: Tables) -> DataFrame:
    """Look up the deprecation version (`since`) of each deprecated function."""
    versions = catalog["deprecated"].withColumnRenamed("id", "deprecated_id")
    links = lookup(catalog["deprecated_prototype_ref"], versions, "deprecated_id")
    return links.select("prototype_id", "since")


def _prune_type_tables(catalog: Tables, type_ids: DataFrame) -> Tables:
    """Bloom-filter the type tables to `type_ids` and their re-exports; may keep false positives."""
    edges = stage(
        bloom_prefilter(catalog["type_import_map"], type_ids.toDF("from_type_id"))
    )
    required_ids = stage(type_ids.union(edges.select("to_type_id")).distinct())
    id_columns = {
        "type_symbol": "id",
        "type_module_ref": "type_id",
        "type_crate_ref": "type_id",
    }
    pruned_tables = {
        name: bloom_prefilter(catalog[name], required_ids.toDF(column))
        for name, column in id_columns.items()
    }
    return ChainMap(pruned_tables, {"type_import_map": edges}, catalog)


def _resolve_display_types(
    catalog: Tables, crate: str | None, type_ids: DataFrame | None = None
) -> DataFrame:
    """Compute `display_types` for the whole catalog, or for at least `type_ids` if given."""
    if "path_index" not in catalog:
        catalog = catalog if type_ids is None else _prune_type_tables(catalog, type_ids)
        paths = mapped_types(named_types(catalog), catalog["type_import_map"], crate)
        return display_types(paths, crate)
    paths = catalog["path_index"]
    if type_ids is not None:
        ids = IdSet(type_ids)
        paths = ids.only(
            prune_by_id_ranges(catalog, ids, TYPE_ID_COLUMNS)["path_index"], "type_id"
        )
    return display_types(paths.filter(_visible_from(crate, "target_crate")), crate)


def search_signatures(
    catalog: Tables,
    crate: str | None = None,
    arg_type: str | None = None,
    arg_categories: Sequence[str | None] = (),
    return_type: str | None = None,
    return_categories: Sequence[str | None] = (),
) -> DataFrame:
    """Return matching functions with nested owner, arguments and return, numbered by `position`.

    `crate` selects the display paths of types; it does not filter the results. A function whose
    owner is not visible from it is kept, with null owner fields, and sorts last.
    """
    filters = [
        ("arg", arg_type, arg_categories),
        ("return", return_type, return_categories),
    ]
    narrower, wider = filters if arg_type is not None else reversed(filters)
    use_index = "name_index" in catalog and (arg_type, return_type) != (None, None)
    fetch_details = partial(
        _indexed_details if use_index else _scanned_details, catalog, narrower, wider
    )
    if fits_broadcast(catalog["type_symbol"]):
        # For a small type table, resolving every type is faster than waiting for the required ids.
        spark = catalog["type_symbol"].sparkSession
        resolve_all_types = partial(_resolve_display_types, catalog, crate)
        (details, is_small_result), display_df = run_concurrently(
            spark, fetch_details, resolve_all_types
        )
    else:
        details, is_small_result = fetch_details()
        display_df = _resolve_display_types(
            catalog, crate, stage(details.select("type_id").dropna().distinct())
        )
    return _with_position(_nest_details(details, display_df), is_small_result)


def _function_details(catalog: Tables, matched_ids: DataFrame) -> DataFrame:
    """Union the detail rows of all functions with `matches` flag rows for `matched_ids`."""
    return _union_all(
        matched_ids.withColumn("matches", F.lit(True)),
        catalog["prototype"].withColumnRenamed("id", "prototype_id"),
        lookup_deprecation(catalog),
        catalog["prototype_owner_ref"].withColumnRenamed("owner_type_id", "type_id"),
        _union_all(
            catalog["prototype_arg_order_ref"], catalog["prototype_return_ref"]
        ).select("prototype_id", "sort_order", "category", _explode_type_ids()),
    )


def _scanned_details(
    catalog: Tables, narrower: tuple, wider: tuple
) -> tuple[DataFrame, bool]:
    """Scan for the `_function_details` of matching functions, plus Bloom filter false positives.

    The number of matches is unbounded, so the returned small-result flag is always False.
    """
    candidates = filter_by_type(catalog, *narrower)
    matched_ids = stage(
        candidates.join(_find_usages(catalog, *wider), "prototype_id", "left_semi")
    )
    return (
        stage_compact(
            bloom_prefilter(_function_details(catalog, matched_ids), matched_ids)
        ),
        False,
    )


def _indexed_details(
    catalog: Tables, narrower: tuple, wider: tuple
) -> tuple[DataFrame, bool]:
    """Find candidates in the name index and read their `_function_details` by id range.

    Also return whether there are at most `SHORT_ANSWER` candidates.
    """
    kind, name, categories = wider
    usages = _find_usages(catalog, *narrower)
    candidates = IdSet(
        usages if name is None else usages.intersect(_find_usages(catalog, *wider))
    )
    tables = prune_by_id_ranges(catalog, candidates, FUNCTION_ID_COLUMNS)
    details_in_range = _function_details(
        tables, _find_usages(tables, kind, None, categories)
    )
    return (
        stage(candidates.only(details_in_range, "prototype_id")),
        candidates.size <= SHORT_ANSWER,
    )


def _with_position(results: DataFrame, is_small_result: bool) -> DataFrame:
    sort_columns = (
        "owner.crate_symbol",
        "owner.module_symbol",
        "owner.symbol",
        "symbol",
        "qual_symbol",
    )
    order = list(map(F.asc_nulls_last, sort_columns))
    if not is_small_result:
        return assign_ids(results, order, "position")
    sorted_results = results.repartition(1).sortWithinPartitions(*order)
    return sorted_results.select(
        (F.monotonically_increasing_id() + 1).alias("position"), "*"
    )


def _nest_details(details: DataFrame, display_df: DataFrame) -> DataFrame:
    """Aggregate the details into one nested row per matching function, in a single shuffle."""
    num_partitions = task_count(details, _DETAILS_PER_TASK)
    entry = F.when(
        F.col("category").isNotNull(), F.struct("sort_order", _item(), "category")
    )
    functions = (
        lookup_by_block(details, display_df, "type_id", "prototype_id", num_partitions)
        .groupBy("prototype_id", "block")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("matches", "symbol", "qual_symbol", "since")
            ),
            _best_owner(),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )

    def slot_fields(sort_order: Column) -> list[Column]:
        """Build `items` and `category` for an argument, or the return if `sort_order` is null."""
        slot_entries = F.filter(
            "entries", lambda entry: entry["sort_order"].eqNullSafe(sort_order)
        )
        items = F.when(F.size(slot_entries) > 0, slot_entries["item"]).alias("items")
        return [items, F.get(slot_entries, 0)["category"].alias("category")]

    arg_positions = F.array_distinct(F.array_compact("entries.sort_order"))
    arguments = F.transform(
        arg_positions, lambda pos: F.struct(*slot_fields(pos), pos.alias("sort_order"))
    )
    owner_fields = (
        F.col(f"owner.{name}").alias(name) for name in (*SYMBOL_FIELDS, "generic_args")
    )
    return functions.filter("matches").select(
        "symbol",
        "qual_symbol",
        F.struct(*owner_fields).alias("owner"),
        F.when(F.size(arg_positions) > 0, arguments).alias("args"),
        F.struct(*slot_fields(F.lit(None))).alias("returns"),
        "since",
    )


def run_searches(
    catalog: Tables, searches: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Run a few `search_signatures` calls concurrently; `search_no` numbers them from 1."""

    def run_search(search_no: int, parameters: Mapping[str, object]) -> DataFrame:
        matches = search_signatures(catalog, **parameters)
        return matches.select(F.lit(search_no).alias("search_no"), "*")

    tasks = (partial(run_search, *search) for search in enumerate(searches, start=1))
    return reduce(
        DataFrame.union, run_concurrently(catalog["prototype"].sparkSession, *tasks)
    )
