"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigatlas.operators.records import normalize_generics
from sigatlas.operators.types import choose_declarations
from sigatlas.plans.record_store import RecordStore
from sigatlas.sources.staging import unique_staging_path
from sigatlas.sources.tables import Records, read_table


def read_functions(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_generics(read_table(spark, folder, "fn_decl"))


def read_declarations(spark: SparkSession, folder: str) -> DataFrame:
    return choose_declarations(read_table(spark, folder, "type_decl"))


def refreshed_records(spark: SparkSession, folder: str) -> Records:
    """Seed a store from the record tables, apply the export files and return current records."""
    store = RecordStore(spark, unique_staging_path(spark, "records"))
    store.seed(Records.read(spark, folder))
    store.refresh(read_table(spark, folder, "export_files"))
    return store.records()
