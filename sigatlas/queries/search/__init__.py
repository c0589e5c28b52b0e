"""Queries for individual search steps, single signature searches and batch searches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.concurrency import run_concurrently
from sigatlas.operators import structured
from sigatlas.plans.search_catalog import CandidateCatalog, SearchCatalog
from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.search import batch, elements, signatures, suggestions
from sigatlas.sources.staging import unique_staging_path, stage_compact
from sigatlas.sources.tables import Records, read_table

EXAMPLE_SEARCHES = (
    {"crate": "std", "return_type": "Result"},
    {"crate": "alloc", "arg_type": "Easel"},
    {"arg_type": "str", "return_categories": ("slice", "tuple")},
    {"crate": "Std", "arg_type": "[u8]"},
)
_INDEX_TABLES = ("prototype", "prototype_type_ref", "type_symbol")
_DEPRECATION_TABLES = ("deprecated", "deprecated_prototype_ref")


def _load_catalog(spark: SparkSession, folder: str) -> StructuredCatalog:
    return SearchCatalog(Records.read(spark, folder))


def _load_candidate_catalog(
    spark: SparkSession, folder: str, arg_type: str | None, return_type: str | None
) -> StructuredCatalog:
    if arg_type is None and return_type is None:
        return _load_catalog(spark, folder)
    return CandidateCatalog(Records.read(spark, folder), arg_type, return_type)


def _mapped(catalog: StructuredCatalog, crate: str | None) -> DataFrame:
    return signatures.mapped_types(catalog.contexts, catalog.type_import_map, crate)


def _resolve_display_types(catalog: StructuredCatalog, crate: str | None) -> DataFrame:
    return signatures.display_types(_mapped(catalog, crate), crate)


def _nest_slots(
    spark: SparkSession,
    folder: str,
    crate: str | None,
    compose: Callable[..., DataFrame],
) -> DataFrame:
    catalog = _load_catalog(spark, folder)
    type_lists, display_df = run_concurrently(
        spark,
        lambda: catalog.type_lists,
        lambda: _resolve_display_types(catalog, crate),
    )
    # Resolve names once per type list, so the slots and their signatures need only one join.
    resolved_lists = stage_compact(
        signatures.nest_items(type_lists, signatures.item_lists(type_lists, display_df))
    )
    return compose(catalog.functions, resolved_lists, by="proto_qual")


def mapped_types(
    spark: SparkSession, folder: str, crate: str | None = "std"
) -> DataFrame:
    """Map each type to its re-exports in `crate`, falling back to its own path."""
    return _mapped(StructuredCatalog(Records.read(spark, folder)), crate)


def filter_by_type(
    spark: SparkSession,
    folder: str,
    kind: str = "arg",
    name: str | None = "Error",
    categories: Sequence[str] = ("slice", "tuple"),
) -> DataFrame:
    """Return functions whose argument or return type (per `kind`) has the given short name."""
    type_names = (name, None) if kind == "arg" else (None, name)
    catalog = _load_candidate_catalog(spark, folder, *type_names).tables(
        *_INDEX_TABLES, *_DEPRECATION_TABLES
    )
    matches = signatures.filter_by_type(catalog, kind, name, categories)
    return (
        catalog["prototype"]
        .withColumnRenamed("id", "prototype_id")
        .join(matches, "prototype_id", "left_semi")
        .join(signatures.lookup_deprecation(catalog), "prototype_id", "left")
        .drop("prototype_id")
    )


def lookup_deprecation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every function in the structured catalog with its deprecation version, if any."""
    catalog = _load_catalog(spark, folder).tables("prototype", *_DEPRECATION_TABLES)
    versions = signatures.lookup_deprecation(catalog).withColumnRenamed(
        "prototype_id", "id"
    )
    return catalog["prototype"].join(versions, "id", "left").drop("id")


def resolve_owners(
    spark: SparkSession, folder: str, crate: str | None = "std"
) -> DataFrame:
    """Resolve each function's owner in `crate`; its fields are null if it is not visible there."""
    catalog = _load_catalog(spark, folder)
    prototypes, display_df = run_concurrently(
        spark, lambda: catalog.prototype, lambda: _resolve_display_types(catalog, crate)
    )
    owners = signatures.resolve_owners(catalog.prototype_owner_ref, display_df)
    functions = prototypes.join(owners, F.col("id") == F.col("prototype_id"), "left")
    return functions.select(F.col("qual_symbol").alias("proto_qual"), "owner.*")


def nest_returns(
    spark: SparkSession, folder: str, crate: str | None = "std"
) -> DataFrame:
    """Represent each return type as a list of type names, resolved for `crate`."""
    return _nest_slots(spark, folder, crate, structured.compose_returns)


def nest_arguments(
    spark: SparkSession, folder: str, crate: str | None = "std"
) -> DataFrame:
    """Represent each argument as a list of type names, resolved for `crate`."""
    return _nest_slots(spark, folder, crate, structured.compose_arguments)


def search_signatures(
    spark: SparkSession,
    folder: str,
    crate: str | None = "std",
    arg_type: str | None = None,
    arg_categories: Sequence[str] = (),
    return_type: str | None = "Result",
    return_categories: Sequence[str] = (),
) -> DataFrame:
    """Search the structured catalog, by default for functions returning `Result`, with std paths."""
    catalog = _load_candidate_catalog(spark, folder, arg_type, return_type).tables()
    criteria = (arg_type, arg_categories, return_type, return_categories)
    return signatures.search_signatures(catalog, crate, *criteria)


def list_all_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """List the catalog in sorted order by running a search with every parameter unset."""
    return search_signatures(spark, folder, crate=None, return_type=None)


def search_by_element(
    spark: SparkSession, folder: str, arg_type: str = "u8", return_type: str = "Result"
) -> DataFrame:
    """Find flat prototypes that take `arg_type`, or a slice of it, and return `return_type`."""
    return elements.search_by_element(
        Records.read(spark, folder), arg_type, return_type, ["slice"]
    )


def batch_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matches for each logged search, in total and within the request's crate."""
    extra_tables = (
        "prototype_owner_ref",
        "type_import_map",
        "type_crate_ref",
        "crate_symbol",
    )
    catalog = _load_catalog(spark, folder).tables(*_INDEX_TABLES, *extra_tables)
    return batch.batch_search_counts(
        catalog, read_table(spark, folder, "search_requests")
    )


def suggest_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three type names for each search phrase that matches no known type."""
    return suggestions.suggest_type_names(
        read_table(spark, folder, "type_decl"),
        read_table(spark, folder, "search_requests"),
    )
