"""Queries that train and apply machine learning models on the function records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigatlas.learning import crate_topics, deprecation_risk, return_types, type_roles
from sigatlas.queries.inputs import read_functions
from sigatlas.sources.tables import read_table


def predict_return_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted return type of each held-out signature."""
    return return_types.predict_return_type(read_functions(spark, folder))


def predict_deprecation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted deprecation risk and actual label of each held-out signature."""
    return deprecation_risk.predict_deprecation(read_functions(spark, folder))


def cluster_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each crate to one of twelve topic clusters."""
    return crate_topics.cluster_crates(read_functions(spark, folder))


def related_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find each type's five nearest neighbours based on their roles in signatures."""
    type_decl = read_table(spark, folder, "type_decl")
    return type_roles.related_types(read_functions(spark, folder), type_decl)
