"""Test that every query with a SQL definition matches it and uses scalable physical plans.

The edge-case registry (`odd`) runs with broadcast joins disabled to exercise the plans a cluster
would use. The sample and empty registries run with broadcast joins enabled.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from importlib import import_module
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

import sigatlas.queries
from sigatlas.plans.search_catalog import CandidateCatalog
from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.queries import search
from sigatlas.search.batch import batch_search_counts
from sigatlas.search.signatures import search_signatures
from sigatlas.sources.tables import Records, read_table
from tests.support import to_multiset, evaluate_sql_definition

plans = ContextVar("plans")


def discover_sql_defined_queries():
    for file in sorted(Path(sigatlas.queries.__file__).parent.glob("*/*.sql")):
        package = import_module(f"sigatlas.queries.{file.parent.name}")
        if hasattr(package, file.stem):
            yield getattr(package, file.stem)


def record_executed_plan(df):
    plans.get([]).append(df._jdf.queryExecution().executedPlan().toString())


def run(spark, query, folder, broadcasts):
    session = spark.newSession()
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plans.set([])
    result = query(session, folder)
    record_executed_plan(result)
    return result.toArrow(), plans.get()


@pytest.fixture(scope="module")
def noting_plans():
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        record_executed_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(spark, request, noting_plans):
    """Map each selected test case to a future holding its result and plans.

    Cases run concurrently because small jobs spend most of their time waiting.
    """

    def submit(query, registry):
        folder = request.getfixturevalue(registry)
        return (query, registry), pool.submit(
            run, spark, query, folder, registry != "odd"
        )

    selected = [item for item in request.session.items if item.function is test_query]
    with ThreadPoolExecutor(6) as pool:
        yield dict(submit(**case.callspec.params) for case in selected)
        pool.shutdown(cancel_futures=True)


def listing_order(row):
    owner = row["owner"]
    names = (
        owner["crate_symbol"],
        owner["module_symbol"],
        owner["symbol"],
        row["symbol"],
    )
    return [(name is None, name) for name in names]


def assert_valid_ids(table):
    """Validate the leading id column, which SQL definitions omit when its ordering has ties."""
    sorted_table = table.sort_by(table.column_names[0])
    ids = sorted_table[0].to_pylist()
    rows = sorted_table.to_pylist()
    if "via_crate" in table.column_names:
        # Ids can have gaps: functions without an owner get a flat catalog id but no prototype.
        assert len(set(ids)) == len(ids)
        assert rows == sorted(rows, key=lambda row: row["via_crate"] is not None)
    else:
        assert ids == list(range(1, len(ids) + 1))
    if "position" in table.column_names:
        assert rows == sorted(rows, key=listing_order)


def kind_of(data_type):
    """Normalize an Arrow type to ignore numeric widths, which vary between SQL engines."""
    if data_type.num_fields:
        return [kind_of(data_type.field(n).type) for n in range(data_type.num_fields)]
    return re.match("(?:large_)?([a-z]+)", str(data_type))[1].replace("decimal", "int")


def assert_matches_definition(actual, expected):
    if actual.column_names[0] in {"id", "position"} - set(expected.column_names):
        assert_valid_ids(actual)
        actual = actual.remove_column(0)
    assert actual.column_names == expected.column_names
    assert list(map(kind_of, actual.schema.types)) == list(
        map(kind_of, expected.schema.types)
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("query", list(discover_sql_defined_queries()))
@pytest.mark.parametrize(
    "registry",
    ["odd", "small", "empty", pytest.param("medium", marks=pytest.mark.exhaustive)],
)
def test_query(outcomes, request, query, registry):
    result, executed_plans = outcomes[query, registry].result()
    assert_matches_definition(
        result,
        evaluate_sql_definition(query.__name__, request.getfixturevalue(registry)),
    )
    for plan in executed_plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
            assert "Aggregate(keys=[]" in exchange_child


@pytest.mark.parametrize(
    "query, n_sorts",
    [
        (search.search_signatures, 1),
        (search.filter_by_type, 0),
        (search.lookup_deprecation, 0),
        (search.resolve_owners, 1),
        (search.batch_search_counts, 1),
    ],
)
def test_searches_sort_results_or_types_but_never_all_functions(
    spark, small, noting_plans, query, n_sorts
):
    _, executed_plans = run(spark, query, small, broadcasts=True)
    sorts = re.findall(r"rangepartitioning\(.*", "".join(executed_plans))
    assert len(sorts) == n_sorts and not any("owner_key" in sort for sort in sorts)


def test_search_builds_tables_only_for_candidates(spark, small):
    records = Records.read(spark, small)
    n_candidates = CandidateCatalog(records, "Error", None)["prototype"].count()
    assert (
        n_candidates
        == len(evaluate_sql_definition("filter_by_type", small))
        < records.fn_decl.count() / 5
    )


def test_full_catalog_search_matches_sql_definitions(spark, odd):
    catalog = StructuredCatalog(Records.read(spark, odd)).tables()
    assert_matches_definition(
        search_signatures(catalog).toArrow(),
        evaluate_sql_definition("list_all_signatures", odd),
    )
    counts = batch_search_counts(catalog, read_table(spark, odd, "search_requests"))
    assert_matches_definition(
        counts.toArrow(), evaluate_sql_definition("batch_search_counts", odd)
    )
