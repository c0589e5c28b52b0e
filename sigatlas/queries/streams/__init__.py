"""Queries that run the streaming jobs over all currently available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from sigatlas.plans.search_catalog import SearchCatalog
from sigatlas.sources.staging import unique_staging_path
from sigatlas.sources.tables import Records, read_table, stream_table
from sigatlas.streaming import records, searches


def stream_new_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed of signatures that incoming files add to the stored API."""
    output_path = unique_staging_path(spark, "feed")
    files = stream_table(spark, folder, "export_files")
    existing_functions = read_table(spark, folder, "fn_decl")
    records.stream_new_signatures(
        files, existing_functions, output_path
    ).awaitTermination()
    return records.signature_feed(spark, output_path).read()


def stream_type_index(spark: SparkSession, folder: str) -> DataFrame:
    """Count the signatures for each entry in the type-name index."""
    output_path = unique_staging_path(spark, "type-index")
    functions = stream_table(spark, folder, "fn_decl")
    types = read_table(spark, folder, "type_decl")
    records.stream_type_index(functions, types, output_path).awaitTermination()
    return records.type_index(spark, output_path).read()


def stream_search_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one result row per search request."""
    output_path = unique_staging_path(spark, "answers")
    catalog = SearchCatalog(Records.read(spark, folder)).tables(
        "prototype", "prototype_type_ref", "type_symbol", "deprecated_prototype_ref"
    )
    requests = stream_table(spark, folder, "search_requests")
    searches.stream_search_answers(requests, catalog, output_path).awaitTermination()
    return searches.search_answers(spark, output_path).read()


def stream_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Report the type names searched for each day and whether they exist in the catalog."""
    output_path = unique_staging_path(spark, "demand")
    requests = stream_table(spark, folder, "search_requests")
    types = read_table(spark, folder, "type_decl")
    searches.stream_search_demand(requests, types, output_path).awaitTermination()
    return searches.search_demand(spark, output_path).read()
