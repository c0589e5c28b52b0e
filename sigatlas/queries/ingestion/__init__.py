"""Queries that ingest raw export files and keep the stored records in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.functions.paths import SYMBOL_FIELDS
from sigatlas.operators.records import list_records
from sigatlas.queries.inputs import refreshed_records
from sigatlas.sources.export_files import scan_files
from sigatlas.sources.staging import unique_staging_path
from sigatlas.sources.tables import Records, read_table


def scan_function_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the function records from all readable export files."""
    return scan_files(read_table(spark, folder, "export_files"), "fn_decl").select(
        "file_id",
        "record_no",
        "src_crate",
        "proto",
        "proto_qual",
        F.col("owner.lookup_key").alias("owner_key"),
        F.col("owner.generic_args").alias("owner_generics"),
        F.col("ret_decl.lookup_key").alias("return_key"),
        F.sort_array("args")["lookup_key"].alias("arg_keys"),
        "deprecated",
    )


def scan_type_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type records from all readable export files."""
    return scan_files(read_table(spark, folder, "export_files"), "type_decl").select(
        "file_id",
        "record_no",
        "src_crate",
        "lookup_key",
        *(f"decl.{name}" for name in (*SYMBOL_FIELDS, "alias", "deprecated")),
        F.get("decl.slice_member.lookup_key", 0).alias("slice_key"),
        F.col("decl.tuple_members.lookup_key").alias("tuple_keys"),
    )


def refresh_crate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each crate's datasets with its latest files and return all stored records."""
    return list_records(refreshed_records(spark, folder), "file_id")
