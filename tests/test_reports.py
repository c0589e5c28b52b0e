"""Test reports, batch searches and streams on a small registry against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.queries import analytics, extraction, flat, search, streams, structured
from sigatlas.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_rows_equal,
    serialize_records,
    declaration,
    make_export_file,
    function,
    make_request,
    make_slice_declaration,
    write_tables,
)

OLD, NEW = "a::m::Old", "a::m::New"
GET_FN = function(NEW, "get", [NEW], "u8", crate="a")
MAKE_FN = function(NEW, "make", ["u8"], NEW, crate="a")
DROP = function(NEW, "drop", [NEW], "u8", since="1.10.0", crate="a")
FREE_FN = function(NEW, "free", since="1.2.0", crate="a")
USE_FN = function("u8", "use", [f"[{OLD}]", "ghost"], OLD, crate="b")
OWNERLESS_FN = function(None, "loose", crate="b")
FRESH_FN = function(NEW, "fresh", crate="a")
get, make, drop, free, use, loose, fresh = (
    fn["proto_qual"]
    for fn in (GET_FN, MAKE_FN, DROP, FREE_FN, USE_FN, OWNERLESS_FN, FRESH_FN)
)
REGISTRY = {
    "fn_decl": [GET_FN, GET_FN, MAKE_FN, DROP, FREE_FN, USE_FN, OWNERLESS_FN],
    "type_decl": [
        declaration(OLD, "a", deprecated="0.9.0"),
        declaration(NEW, "a"),
        declaration("u8", "a"),
        make_slice_declaration(OLD, "b"),
    ],
    "export_files": [
        make_export_file(1, "exp/a/fn_decl.json", serialize_records([GET_FN, MAKE_FN])),
        make_export_file(
            2,
            "exp/a/fn_decl.json",
            serialize_records(
                [
                    {**GET_FN, "deprecated": "2.0.0"},
                    {**DROP, "deprecated": None},
                    FREE_FN,
                    FRESH_FN,
                ]
            ),
            day=4,
        ),
        make_export_file(3, "exp/a/fn_decl.json", serialize_records([MAKE_FN]), day=2),
        # Intentionally truncated JSON.
        make_export_file(4, "exp/a/fn_decl.json", "[{", day=9),
        make_export_file(
            5, "exp/a/type_decl.json", serialize_records([declaration(NEW)])
        ),
        make_export_file(
            6, "exp/c/fn_decl.json", serialize_records([OWNERLESS_FN, OWNERLESS_FN])
        ),
    ],
    "search_requests": [
        make_request(1, "New", "u8", crate="a"),
        make_request(1, "New", "u8", crate="a"),
        make_request(2, crate="b"),
        make_request(3, " neW", "Olds"),
        make_request(4, "Old", arg_cat1="slice"),
    ],
}
FACTS = {
    "type_facts": [
        (1, "named", 0, "c::Show"),
        (2, "slice", 0, "u8"),
        (3, "slice", 0, "u8"),
    ],
    "impl_facts": [(10, 1, 2, ""), (11, 1, 3, "1.0.0"), (12, None, 9), (13, 1, 1)],
    "fn_facts": [
        (1, "c", "impl_fn", "show", 10),
        (2, "d", "const", "WIDTH", 11),
        (3, "c", "impl_fn", "lost", 99),
        (4, "c", "fn", "free"),
    ],
    "slot_facts": [
        (1, "arg", 0, 2),
        (1, "arg", 0, 2),
        (1, "Arg", 1, 9),
        (7, "return", 0),
    ],
    "generic_facts": [(1, "fn", 0, "T", "type"), (1, "impl", 0, "T", "type")],
}


def day(offset):
    return datetime(2025, 3, 1 + offset)


# Maps each query to its expected schema (DDL), followed by its expected rows.
EXPECTED_REPORTS = {
    analytics.api_changes: [
        "src_crate string, owner_key string, proto string, n_added bigint, n_removed bigint, "
        "n_deprecated bigint, n_revived bigint, is_breaking boolean",
        ("a", NEW, "get", 0, 0, 1, 0, False),
        ("a", NEW, "make", 0, 1, 0, 0, True),
        ("a", NEW, "drop", 0, 0, 0, 1, False),
        ("a", NEW, "fresh", 1, 0, 0, 0, False),
        ("c", "", "loose", 1, 0, 0, 0, False),
    ],
    analytics.signature_history: [
        "src_crate string, proto_qual string, first_file_id bigint, valid_from timestamp, "
        "valid_to timestamp, n_releases int",
        ("a", get, 1, day(0), day(2), 1),
        ("a", make, 1, day(0), day(4), 2),
        *(
            ("a", signature, 2, day(4), None, 1)
            for signature in (get, drop, free, fresh)
        ),
        ("c", loose, 6, day(0), None, 1),
    ],
    analytics.removed_type_impact: [
        "src_crate string, lookup_key string, n_signatures bigint, n_crates bigint",
        ("a", OLD, 1, 1),
    ],
    analytics.deprecation_timeline: [
        "src_crate string, since string, n_signatures bigint, n_cumulative bigint, "
        "cumulative_share double",
        ("a", "1.2.0", 1, 1, 0.25),
        ("a", "1.10.0", 1, 2, 0.5),
    ],
    analytics.deprecated_type_exposure: [
        "src_crate string, proto_qual string, lookup_key string, since string, "
        "as_argument boolean, as_return boolean",
        ("b", use, OLD, "0.9.0", True, True),
    ],
    search.batch_search_counts: [
        "request_id bigint, n_matches bigint, n_in_crate bigint",
        *[(1, 3, 3), (2, 5, 1), (3, 0, 0), (4, 0, 0)],
    ],
    search.suggest_type_names: [
        "phrase string, rank int, suggestion string, distance int, n_keys bigint",
        (" neW", 1, "New", 0, 1),
        ("Olds", 1, "Old", 1, 1),
    ],
    extraction.check_fact_constraints: [
        "rule string, violations bigint",
        *(
            (f"slot_{rule}", 1)
            for rule in ("repeated", "kind", "unresolved", "without_type")
        ),
        ("slot_without_function", 1),
        ("method_without_impl", 1),
        ("function_without_module", 1),
        ("impl_without_owner", 1),
        ("generic_without_scope", 1),
    ],
    extraction.trait_implementors: [
        "trait_key string, type_key string, n_impls bigint, n_crates bigint, "
        "methods array<string>, is_deprecated boolean",
        ("c::Show", "[u8]", 2, 2, ("show",), True),
        ("c::Show", "c::Show", 1, 0, (), False),
    ],
    flat.reconcile_signatures: [
        "proto_qual string, qual_symbol string, lost_slots int, verdict string",
        *((signature, signature, 0, "same") for signature in (get, make, drop, free)),
        (use, f"u8::use([{OLD}]) -> {OLD}", 1, "lost_slots"),
        (loose, None, 0, "dropped"),
    ],
    streams.stream_new_signatures: [
        "src_crate string, proto_qual string, is_new_crate boolean",
        ("a", fresh, False),
        ("c", loose, True),
    ],
    streams.stream_type_index: [
        "symbol string, kind string, category string, n_signatures bigint",
        ("New", "arg", "nominal", 2),
        ("New", "return", "nominal", 1),
        ("u8", "arg", "nominal", 1),
        ("u8", "return", "nominal", 2),
        ("[Old]", "arg", "nominal", 1),
        ("Old", "arg", "slice", 1),
        ("Old", "return", "nominal", 1),
    ],
    streams.stream_search_answers: [
        "request_id bigint, n_matches bigint, n_live bigint, first_match string",
        *[(1, 3, 2, drop), (2, 5, 4, drop), (3, 0, 0, None), (4, 0, 0, None)],
    ],
    streams.stream_search_demand: [
        "day date, kind string, phrase string, n_requests bigint, is_known boolean",
        *(
            (day(0).date(), "arg", name, 1, name != " neW")
            for name in ("New", " neW", "Old")
        ),
        *((day(0).date(), "return", name, 1, name == "u8") for name in ("u8", "Olds")),
    ],
}


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    facts = {
        name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
        for name, rows in FACTS.items()
    }
    return write_tables(tmp_path_factory.mktemp("registry"), **REGISTRY, **facts)


@pytest.fixture(scope="module")
def results(spark, registry):
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(query, spark.newSession(), registry)
            for query in EXPECTED_REPORTS
        }


@pytest.mark.parametrize("query", EXPECTED_REPORTS)
def test_query_returns_expected_schema_and_rows(results, query):
    expected_ddl, *expected_rows = EXPECTED_REPORTS[query]
    result_df = results[query].result()
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert_rows_equal(result_df, *expected_rows)


def test_dry_run_reports_constraint_violations(spark, registry, monkeypatch):
    duplicate_key_df = spark.createDataFrame(
        [(1, "u8"), (1, None)], "id long, symbol string"
    )
    monkeypatch.setattr(StructuredCatalog, "type_symbol", duplicate_key_df)
    violations_df = structured.check_constraints(spark, registry).filter(
        "violations > 0"
    )
    assert_rows_equal(
        violations_df, ("type_symbol", "primary_key", 1), ("type_symbol", "not_null", 1)
    )
