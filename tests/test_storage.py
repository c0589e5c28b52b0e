"""Tests for staged tables and stores."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sigatlas.concurrency import run_concurrently
from sigatlas.sources.files import TemporaryFolder
from sigatlas.sources.partitioned import MAX_PUSHED_KEYS, PartitionedTable
from sigatlas.sources.staging import (
    RollingCheckpoint,
    unique_staging_path,
    releasing_staged,
    stage,
)
from sigatlas.sources.store import Store
from tests.support import assert_rows_equal, to_multiset, collect_scan_metric


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_staging_on_cluster_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert unique_staging_path(configured_session, "job").startswith(
        "hdfs:///shared/sigatlas/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        unique_staging_path(make_fake_cluster_session({}), "job")


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(1))
    with releasing_staged():
        (inner_df,) = run_concurrently(spark, lambda: stage(outer_df))
        staged_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.parent.exists()
    assert_rows_equal(outer_df, (0,))


def test_rolling_checkpoint_retains_only_latest_result(spark):
    def increment_ids(df):
        intermediate_dfs.append(stage(df))
        return intermediate_dfs[-1].select((F.col("id") + 1).alias("id"))

    checkpoint = RollingCheckpoint()
    intermediate_dfs = []
    first_df = checkpoint.advance(increment_ids, spark.range(1))
    assert_rows_equal(checkpoint.advance(increment_ids, first_df), (2,))
    assert not any(
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (first_df, *intermediate_dfs)
    )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, tmp_path)


def test_store_update_is_atomic(spark, tmp_path):
    single_row_df = spark.range(1)
    failing_df = single_row_df.withColumn("id", F.raise_error("lost").cast("int"))
    Store(spark, tmp_path).update(
        replace={"kept": single_row_df, "grown": single_row_df}
    )
    with pytest.raises(PySparkException, match="lost"):
        Store(spark, tmp_path).update(
            replace={"kept": failing_df}, append={"grown": single_row_df}
        )
    Store(spark, tmp_path).update(append={"grown": spark.range(1, 2)})

    store = Store(spark, tmp_path)
    assert_rows_equal(store["kept"], (0,))
    assert_rows_equal(store["grown"], (0,), (1,))
    assert len(store.unused_folders()) == 2


def test_store_rejects_conflicting_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.update(note=1)
    with pytest.raises(FileExistsError):
        second_writer.update(note=2)
    assert Store(spark, tmp_path).notes == {"note": 1}


def test_store_opens_at_latest_commit(spark, tmp_path):
    for n_commits in range(10):
        assert Store(spark, tmp_path).notes.get("commits", 0) == n_commits
        Store(spark, tmp_path).update(commits=n_commits + 1)


def test_key_lookup_scans_small_fraction_of_partitioned_table(spark):
    def with_key_column(ids_df):
        return ids_df.select("id", F.format_string("c::m::T%d", "id").alias("key"))

    table = PartitionedTable(with_key_column(spark.range(1_500_000)), "key")
    batch_df = with_key_column(spark.range(0, 1_500_000, 1500))
    assert (
        collect_scan_metric(pruned_df := table.near(batch_df))["partitioned"] < 150_000
    )
    assert to_multiset(pruned_df) == to_multiset(batch_df)

    large_batch_df = with_key_column(spark.range(MAX_PUSHED_KEYS + 1))
    assert (
        large_batch_df.subtract(table.near(large_batch_df)).isEmpty()
        and table.near(large_batch_df.limit(0)).isEmpty()
    )
