"""Audit a tree of crate folders: load the valid datasets and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.operators.joins import lookup
from sigatlas.schemas import DATASETS
from sigatlas.sources.crate_files import read_file_tree
from sigatlas.sources.crate_tree import FAULTS, fault_reason
from sigatlas.sources.export_files import parse_files
from sigatlas.sources.staging import releasing_staged, stage
from sigatlas.sources.store import Store
from sigatlas.sources.tables import Records

WHOLE = "whole"
UNREADABLE = "unreadable_file"


def _summarize_by_dataset(parsed_shards: DataFrame) -> DataFrame:
    """Return one row per dataset, with the most severe error across its shards."""
    status = F.coalesce("fault", F.when(F.col("reason").isNotNull(), UNREADABLE))
    error = F.struct(
        F.array_position(F.lit([*FAULTS, UNREADABLE]), status).alias("gravity"),
        status.alias("status"),
        "path",
        F.coalesce(fault_reason(), "reason").alias("reason"),
    )
    worst_error = F.min(F.when(status.isNotNull(), error))
    return parsed_shards.groupBy("file_id", "src_crate", "dataset").agg(
        F.coalesce(worst_error["status"], F.lit(WHOLE)).alias("status"),
        F.max("n_written").alias("n_written"),
        F.when(worst_error.isNull(), F.sum("n_records")).otherwise(0).alias("n_loaded"),
        *(worst_error[name].alias(name) for name in ("path", "reason")),
    )


@releasing_staged()
def audit_crate_tree(
    spark: SparkSession, root: str, folder: str, crates: DataFrame | None = None
) -> Store:
    """Scan the tree at `root` once without modifying it, and publish five tables in `folder`.

    `fn_decl`, `type_decl` and `import_map` contain all records from valid datasets only. `report`
    lists each dataset's `status`, the record count from its commit record (`n_written`, null if
    there is none) and the count loaded. `quarantine` contains the report rows for invalid datasets,
    with the `path` of the failing file and the `reason`. If the folder for a `src_crate` in
    `crates` is missing, all three of its datasets are reported as lost.
    """
    shards = read_file_tree(spark, root, crates=crates).filter(
        F.col("dataset").isNotNull()
    )
    parsed_shards = stage(parse_files(shards).drop("body"))
    report = stage(_summarize_by_dataset(parsed_shards))
    quarantine = stage(report.filter(F.col("status") != WHOLE))
    valid_shards = lookup(
        parsed_shards, quarantine.select("file_id"), "file_id", "left_anti"
    )
    store = Store(spark, folder)
    store.update(
        replace={
            **{
                dataset: valid_shards.select("src_crate", F.inline(dataset))
                for dataset in DATASETS
            },
            "report": report.drop("file_id", "path", "reason"),
            "quarantine": quarantine.drop("file_id", "n_loaded"),
        }
    )
    return store


def audited_records(spark: SparkSession, folder: str) -> Records:
    """Read the records loaded by `audit_crate_tree`, for use as build input."""
    store = Store(spark, folder)
    return Records(*(store[dataset] for dataset in DATASETS))
