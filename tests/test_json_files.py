"""Tests for writing and reading crate directories and catalog exports."""

import io
import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from sigatlas.sources.catalog_export import export_catalog, restore_catalog
from sigatlas.sources.task_files import list_files
from tests.support import assert_rows_equal, to_multiset, function


def test_distributed_listing_returns_all_data_files(spark, tmp_path):
    paths = [
        f"{a}/_{b}/.{c}/file" for a in range(3) for b in range(3) for c in range(2)
    ]
    for path in [*paths, "0/.file.crc", f"0/_pending-{'0' * 32}"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    assert_rows_equal(
        list_files(spark, tmp_path, entries_per_task=2).select("path"), *zip(paths)
    )


def test_export_round_trip_preserves_types_and_values(spark, tmp_path):
    edge_cases_df = spark.range(3).select(
        (F.col("id") + 2**62).alias("id"),
        F.lit(["", 'q"\\\n ', "𝒜"])[F.col("id").cast("int")].alias("text"),
        F.slice(F.lit(["b", "a"]), 1, F.col("id").cast("int")).alias("list"),
        F.array(F.struct(F.col("id").cast("int").alias("index"))).alias("nested"),
    )
    tables = {
        "awkward": edge_cases_df,
        "empty": edge_cases_df.limit(0),
        "long": spark.range(0, 25_000, 1, 1),
    }
    export_catalog(tables, tmp_path, rows_per_file=12_000)

    restored = restore_catalog(spark, tmp_path)
    assert {name: (df.dtypes, to_multiset(df)) for name, df in restored.items()} == {
        name: (df.dtypes, to_multiset(df)) for name, df in tables.items()
    }
    file_row_counts = {
        name: sorted(
            len(json.loads(path.read_bytes()))
            for path in tmp_path.glob(f"{name}/part-*")
        )
        for name in ("empty", "long")
    }
    assert file_row_counts == {"empty": [0], "long": [1000, 12_000, 12_000]}


def test_task_retry_does_not_duplicate_or_drop_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 20 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    numbers_df = spark.range(0, 300_000, 1, 1).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    export_catalog({"numbers": numbers_df}, tmp_path, rows_per_file=70_000)
    restored_df = restore_catalog(spark, tmp_path)["numbers"]
    assert restored_df.count() == restored_df.distinct().count() == 300_000


def test_export_overwrite_is_atomic(spark, tmp_path):
    export_catalog({"numbers": spark.range(100), "dropped": spark.range(1)}, tmp_path)
    failing_df = spark.range(1).withColumn("id", F.raise_error("task lost").cast("int"))
    with pytest.raises(PySparkException, match="task lost"):
        export_catalog(
            {"numbers": spark.range(0, 500, 1, 30).union(failing_df)}, tmp_path
        )
    assert to_multiset(restore_catalog(spark, tmp_path)["numbers"]) == to_multiset(
        spark.range(100)
    )

    export_catalog({"numbers": spark.range(0, 2, 1, 1)}, tmp_path)
    (numbers_df,) = restore_catalog(spark, tmp_path).values()
    assert_rows_equal(numbers_df, (0,), (1,))
    assert (
        sum(len(json.loads(path.read_bytes())) for path in tmp_path.glob("*/part-*"))
        == 2
    )
