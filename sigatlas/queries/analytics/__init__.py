"""Reports on the size, health and history of the registry's APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigatlas.analytics import audits, deprecation, releases, similarity, usage
from sigatlas.queries.inputs import read_declarations, read_functions
from sigatlas.sources.staging import unique_staging_path
from sigatlas.sources.tables import Records, read_table


def dangling_type_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find type keys that are referenced but have no actual declaration."""
    return audits.find_dangling_type_references(Records.read(spark, folder))


def unresolved_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each crate's API the extractor could not resolve."""
    return audits.unresolved_type_report(read_functions(spark, folder))


def crate_api_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one API summary row per crate."""
    return usage.crate_api_summary(Records.read(spark, folder))


def type_usage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crate's ten most used types."""
    return usage.type_usage_ranking(
        read_functions(spark, folder), read_declarations(spark, folder)
    )


def ambiguous_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find short names that resolve to multiple distinct types in a search."""
    declarations = read_declarations(spark, folder)
    return usage.ambiguous_type_names(
        declarations, read_table(spark, folder, "import_map")
    )


def approx_type_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of signatures and crates that use each type."""
    return usage.approx_type_reach(read_functions(spark, folder))


def frequent_type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent pairs of argument and return type."""
    return usage.frequent_type_pairs(read_functions(spark, folder))


def signature_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signature size quantiles per crate."""
    return usage.signature_size_quantiles(read_functions(spark, folder))


def similar_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of crates with nearly identical sets of function names."""
    return similarity.similar_crates(read_functions(spark, folder))


def deprecated_type_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-deprecated functions that take or return a deprecated type."""
    type_decl = read_table(spark, folder, "type_decl")
    return deprecation.deprecated_type_exposure(
        read_functions(spark, folder), type_decl
    )


def deprecated_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a non-deprecated replacement for each deprecated function."""
    return deprecation.deprecated_replacements(read_functions(spark, folder))


def deprecation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Report cumulative deprecations by version for each crate."""
    return deprecation.deprecation_timeline(read_functions(spark, folder))


def api_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the APIs that each re-extracted crate added, removed, deprecated and undeprecated."""
    files = read_table(spark, folder, "export_files")
    return releases.api_changes(read_table(spark, folder, "fn_decl"), files)


def signature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of signature additions and removals for each crate's API."""
    files = read_table(spark, folder, "export_files")
    return releases.write_signature_history(
        files, unique_staging_path(spark, "history")
    )


def removed_type_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the signatures in other crates that still use each type removed by a new release."""
    return releases.removed_type_impact(
        read_functions(spark, folder),
        read_table(spark, folder, "type_decl"),
        read_table(spark, folder, "export_files"),
    )
