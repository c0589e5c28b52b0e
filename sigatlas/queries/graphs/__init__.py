"""Graph queries over re-exports, containers, modules, conversions and dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigatlas.analytics import callability, dependencies
from sigatlas.queries.inputs import read_declarations, read_functions
from sigatlas.sources.tables import read_table


def callable_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the step at which each function is callable from primitives, or its missing types."""
    declarations = read_declarations(spark, folder)
    return callability.callable_functions(read_functions(spark, folder), declarations)


def crate_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return dependency edges from each crate to the other crates whose types it exposes."""
    return dependencies.crate_dependencies(read_table(spark, folder, "type_decl"))


def transitive_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each crate's transitive dependencies and count its dependents."""
    return dependencies.transitive_dependencies(read_table(spark, folder, "type_decl"))


def crate_build_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order strongly connected components of crates into topological levels, dependencies first."""
    return dependencies.crate_build_order(read_table(spark, folder, "type_decl"))


def crate_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a score per crate for ranking search results."""
    return dependencies.crate_rank(read_table(spark, folder, "type_decl"))
