"""Per-step and end-to-end queries for extracting records from compiler facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.analytics import audits, traits
from sigatlas.operators.records import list_records
from sigatlas.sources.staging import unique_staging_path, stage
from sigatlas.sources.tables import Facts, read_table

_OWNER_FIELDS = {
    "owner_key": "lookup_key",
    "owner_symbol": "symbol",
    "owner_module": "module_symbol",
    "owner_crate": "crate_symbol",
}


def _select_fields(functions: DataFrame, *names: str) -> DataFrame:
    def resolve_column(name: str) -> Column:
        return F.col(
            f"owner.{_OWNER_FIELDS[name]}" if name in _OWNER_FIELDS else name
        ).alias(name)

    return functions.select(*map(resolve_column, names))


def check_fact_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, invalid and dangling compiler facts per rule."""
    return audits.check_fact_constraints(Facts.read(spark, folder))


def trait_implementors(spark: SparkSession, folder: str) -> DataFrame:
    """List the types implementing each trait, with the methods and crates of their impl blocks."""
    return traits.trait_implementors(Facts.read(spark, folder))
