"""Cluster and index a structured catalogue in the layout that `search.index` reads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.concurrency import run_concurrently
from sigatlas.operators.joins import fits_broadcast, lookup
from sigatlas.search.index import (
    FILE_NAME_COLUMN,
    FUNCTION_ID_COLUMNS,
    TYPE_ID_COLUMNS,
    Tables,
)
from sigatlas.search.signatures import own_paths, reexported_paths
from sigatlas.sources.clustering import cluster
from sigatlas.sources.store import Store


def cluster_for_search(table_name: str, df: DataFrame) -> DataFrame:
    """Cluster a catalogue table by its function id column, if it has one."""
    return (
        cluster(df, FUNCTION_ID_COLUMNS[table_name])
        if table_name in FUNCTION_ID_COLUMNS
        else df
    )


def _name_index(catalog: Tables) -> DataFrame:
    """Build the type name index, with function id in the partition key to split skewed names."""
    symbols = catalog["type_symbol"].withColumnRenamed("id", "type_id")
    type_refs = lookup(catalog["prototype_type_ref"], symbols, "type_id")
    sort_keys = ("symbol", "kind", "prototype_id")
    # Range partitioning co-locates duplicates, so deduplication needs no extra shuffle.
    entries = (
        type_refs.select(*sort_keys, "category")
        .repartitionByRange(*sort_keys)
        .distinct()
    )
    return entries.sortWithinPartitions(*sort_keys)


def _path_index(named: DataFrame, type_import_map: DataFrame) -> DataFrame:
    reexported = reexported_paths(named, type_import_map, crate=None)
    return cluster(
        reexported.unionByName(own_paths(named), allowMissingColumns=True), "type_id"
    )


def _file_index(stored: Tables) -> DataFrame:
    def get_key_ranges(name: str, key: str, suffix: str) -> DataFrame:
        group_columns = F.lit(name).alias("table_name"), F.col(FILE_NAME_COLUMN).alias(
            "file"
        )
        by_file = stored[name].groupBy(*group_columns)
        return by_file.agg(
            F.min(key).alias(f"first_{suffix}"), F.max(key).alias(f"last_{suffix}")
        )

    id_ranges = (
        get_key_ranges(name, key, "id")
        for name, key in (FUNCTION_ID_COLUMNS | TYPE_ID_COLUMNS).items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, id_ranges, get_key_ranges("name_index", "symbol", "name")
    )


def write_draft_indexes(store: Store, named: DataFrame) -> list[str]:
    """Write indexes for the store's draft catalogue and return their table names for publishing.

    `named` maps each type `id` to its symbol, module and crate.
    """
    catalog = store.drafts()
    steps = {
        "name_index": partial(_name_index, catalog),
        "path_index": partial(_path_index, named, catalog["type_import_map"]),
    }
    run_concurrently(
        store.spark, *(partial(store.draft, *step) for step in steps.items())
    )
    if fits_broadcast(catalog["prototype"]):
        return [*steps]
    store.draft("file_index", partial(_file_index, store.drafts()))
    return [*steps, "file_index"]
