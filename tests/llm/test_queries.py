"""End-to-end query tests against the reference SQL and the output schemas consumers rely on."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigatlas.llm import queries
from sigatlas.llm.definitions import (
    BENCHMARK_CONTAMINATION_SQL,
    PHRASE_COLLOCATIONS_SQL,
    URL_VERDICTS_SQL,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_multiset

# Synthetic test rows appended to the sample corpus.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ],
    "pages": [
        {"page_id": -n, "url": url}
        for n, url in enumerate(
            [None, "://", "a://X.Example.NET/en/?q", "a://b.org/fr/#"], start=1
        )
    ],
    "benchmark": [{"text": "Two, words!"}, {"text": "one"}, {"text": None}],
    "labels": [{"doc_id": -1}],
}


@pytest.fixture(scope="module")
def corpus(small, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(f"{small}/{name}.parquet")
        schema = pa.schema([field.with_nullable(True) for field in sample.schema])
        table = pa.Table.from_pylist(sample.to_pylist() + rows, schema)
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.url_verdicts, URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.benchmark_contamination, BENCHMARK_CONTAMINATION_SQL, id="benchmark"
        ),
        pytest.param(
            queries.phrase_collocations, PHRASE_COLLOCATIONS_SQL, id="phrases"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    connection = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        connection.register(name, pq.read_table(f"{corpus}/{name}.parquet"))
    actual = query(spark, corpus).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "query, table, columns",
    [
        (
            queries.simhash_groups,
            "documents",
            "doc_id:bigint,fingerprint:string,component_id:bigint",
        ),
        (
            queries.toxicity_scores,
            "documents",
            "doc_id:bigint,held_out:boolean,score:double,predicted:int",
        ),
        (
            queries.archived_pages,
            "pages",
            "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
            "refers_to:bigint",
        ),
    ],
)
def test_query_returns_one_row_per_input_row(spark, corpus, query, table, columns):
    result = query(spark, corpus)
    id_columns = result.columns[:1]
    assert result.schema.simpleString().startswith(f"struct<{columns}")
    assert to_multiset(result.toArrow().select(id_columns)) == to_multiset(
        pq.read_table(f"{corpus}/{table}.parquet", columns=id_columns)
    )
