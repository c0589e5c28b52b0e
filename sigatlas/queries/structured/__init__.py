"""Queries for each step of the structured catalog build and for the full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigatlas.analytics.audits import count_table_rows
from sigatlas.concurrency import run_concurrently
from sigatlas.operators import constraints, structured
from sigatlas.operators.joins import lookup
from sigatlas.plans.structured_catalog import StructuredCatalog, summarize_prototypes
from sigatlas.sources.catalog_export import restore_catalog
from sigatlas.sources.staging import unique_staging_path
from sigatlas.sources.tables import Records, read_table


def _load_catalog(spark: SparkSession, folder: str) -> StructuredCatalog:
    return StructuredCatalog(Records.read(spark, folder))


def _locations(catalog: StructuredCatalog, level: str) -> DataFrame:
    id_column, name = f"{level}_id", f"{level}_symbol"
    links = lookup(
        catalog[f"type_{level}_ref"], catalog[name].toDF(id_column, name), id_column
    )
    return links.select("type_id", id_column, name)


def contextual_types(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each type a standalone id, plus one id per container it appears in."""
    return _load_catalog(spark, folder).contexts.drop("item_indexes")


def type_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each type context with its module id and name."""
    return _locations(_load_catalog(spark, folder), "module")


def type_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each type context with its crate id and name."""
    return _locations(_load_catalog(spark, folder), "crate")


def number_prototypes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to all function records, including duplicates, ordered by owner and name."""
    return _load_catalog(spark, folder).prototype


def link_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Link each function to its owner's type ids and generic arguments."""
    catalog = _load_catalog(spark, folder)
    return structured.link_owners(catalog.functions, catalog.contexts, by="proto_qual")


def compose_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Represent each argument as a category and an ordered list of type ids."""
    catalog = _load_catalog(spark, folder)
    return structured.compose_arguments(
        catalog.functions, catalog.type_lists, by="proto_qual"
    )


def compose_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Represent each return type as a category and an ordered list of type ids."""
    catalog = _load_catalog(spark, folder)
    return structured.compose_returns(
        catalog.functions, catalog.type_lists, by="proto_qual"
    )


def index_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index from type id to the functions that take or return the type."""
    catalog = _load_catalog(spark, folder)
    return structured.index_type_usage(
        catalog.functions, catalog.contexts, by="proto_qual"
    )


def link_reexports(spark: SparkSession, folder: str) -> DataFrame:
    """Return re-exports as edges between type ids."""
    return _load_catalog(spark, folder).type_import_map


def link_deprecation(spark: SparkSession, folder: str) -> DataFrame:
    """Link each deprecated function to the id of its deprecation version."""
    catalog = _load_catalog(spark, folder)
    return structured.link_deprecation(
        catalog.functions, catalog.deprecated, by="proto_qual"
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the build's validation and report violations per rule for the thirteen tables."""
    tables = _load_catalog(spark, folder).tables()
    return constraints.check_constraints(tables, StructuredCatalog.RULES)


def build_structured_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate, publish and export the thirteen tables, and summarize each prototype."""
    output_path = unique_staging_path(spark, "structured")
    return summarize_prototypes(
        StructuredCatalog.build(Records.read(spark, folder), output_path)
    )


def export_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export the catalog, then restore the export and count the rows per table."""
    output_path = unique_staging_path(spark, "structured")
    StructuredCatalog.build(Records.read(spark, folder), output_path)
    return count_table_rows(restore_catalog(spark, f"{output_path}/export"))
