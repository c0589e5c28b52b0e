"""Test that streaming matches batch results across arrival order, batching, duplicates and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.queries import streams
from sigatlas.sources import store
from sigatlas.sources.partitioned import PartitionedTable
from sigatlas.sources.tables import Records, read_table, stream_table
from sigatlas.streaming import records, searches
from tests.support import (
    to_multiset,
    serialize_records,
    declaration,
    evaluate_sql_definition,
    make_export_file,
    function,
    make_request,
    write_tables,
)


@pytest.fixture
def run_with_a_crash(spark, odd, tmp_path, monkeypatch):
    """Stream a table in three overlapping batches, dropping the second commit to force a replay."""
    monkeypatch.setattr(store, "MAX_PARTS", 2)

    def run(table_name, start_query):
        rows = pq.read_table(f"{odd}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        stride = len(rows) // 3

        def process_batches(output_dir, *slice_indices):
            for index in slice_indices:
                pq.write_table(
                    rows.slice(index * stride, stride + 9),
                    input_dir / f"{index}.parquet",
                )
            query = start_query(
                stream_table(spark, tmp_path, table_name, bytes_per_batch=1),
                str(output_dir),
            )
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        def ignore_last_commit(directory, _names):
            return ["1", ".1.crc"] if directory.endswith("checkpoint/commits") else []

        input_dir.mkdir()
        assert process_batches(tmp_path / "before", 2, 0) == [0, 1]
        shutil.copytree(
            tmp_path / "before", tmp_path / "after", ignore=ignore_last_commit
        )
        assert process_batches(tmp_path / "after", 1) == [1, 2]
        return str(tmp_path / "after")

    return run


def test_new_signatures(spark, odd, run_with_a_crash):
    def start_query(files_df, output_dir):
        return records.stream_new_signatures(
            files_df, read_table(spark, odd, "fn_decl"), output_dir
        )

    feed = records.signature_feed(spark, run_with_a_crash("export_files", start_query))
    assert to_multiset(feed.read()) == to_multiset(
        evaluate_sql_definition("stream_new_signatures", odd)
    )


def test_type_index(spark, odd, run_with_a_crash):
    def start_query(functions_df, output_dir):
        return records.stream_type_index(
            functions_df, read_table(spark, odd, "type_decl"), output_dir
        )

    index = records.type_index(spark, run_with_a_crash("fn_decl", start_query))
    assert to_multiset(index.read()) == to_multiset(
        evaluate_sql_definition("stream_type_index", odd)
    )


def test_search_answers(spark, odd, run_with_a_crash):
    catalog = StructuredCatalog(Records.read(spark, odd))

    def start_query(requests_df, output_dir):
        return searches.stream_search_answers(requests_df, catalog, output_dir)

    answers = searches.search_answers(
        spark, run_with_a_crash("search_requests", start_query)
    )
    assert to_multiset(answers.read()) == to_multiset(
        evaluate_sql_definition("stream_search_answers", odd)
    )


def test_search_demand_counts_utc_days_in_any_time_zone(
    spark, odd, run_with_a_crash, request
):
    def start_query(requests_df, output_dir):
        return searches.stream_search_demand(
            requests_df, read_table(spark, odd, "type_decl"), output_dir
        )

    request.addfinalizer(lambda: spark.conf.set("spark.sql.session.timeZone", "UTC"))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    demand = searches.search_demand(
        spark, run_with_a_crash("search_requests", start_query)
    )
    assert to_multiset(demand.read()) == to_multiset(
        evaluate_sql_definition("stream_search_demand", odd)
    )


@pytest.mark.parametrize(
    "query, arriving",
    [
        (streams.stream_new_signatures, "export_files"),
        (streams.stream_type_index, "fn_decl"),
        (streams.stream_search_answers, "search_requests"),
    ],
)
def test_small_batch_prunes_static_table_partitions(
    spark, tmp_path, monkeypatch, query, arriving
):
    functions = [
        function(None, "f", [f"T{n}"], f"T{n}", crate=f"c{n}") for n in range(100)
    ]
    tables = {
        "fn_decl": functions,
        "type_decl": [declaration(f"T{n}") for n in range(100)],
        "export_files": [
            make_export_file(1, "exp/c0/fn_decl.json", serialize_records(functions[:2]))
        ],
        "search_requests": [make_request(1, "T0", "T0")],
    }
    tables[arriving], original_near, scan_stats = (
        tables[arriving][:1],
        PartitionedTable.near,
        [],
    )

    def spy_near(table, keys):
        df = original_near(table, keys)
        partition_dirs = {
            Path(file).parent for (file,) in df.select(F.input_file_name()).collect()
        }
        plan = df._jdf.queryExecution().executedPlan().toString()
        scan_stats.append(
            (
                len(partition_dirs),
                len(df.inputFiles()),
                "PartitionFilters: []" not in plan,
            )
        )
        return df

    monkeypatch.setattr(PartitionedTable, "near", spy_near)
    assert not query(spark, write_tables(tmp_path, **tables)).isEmpty()
    assert scan_stats == [(1, 8, True)]
