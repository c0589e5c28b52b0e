"""Test that indexed catalog searches match a full scan while skipping most non-matching rows."""

from collections import Counter

import numpy as np
import pytest
from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.search import signatures
from sigatlas.search.index import FUNCTION_ID_COLUMNS
from sigatlas.search.signatures import run_searches, search_signatures
from sigatlas.sources import clustering, staging
from sigatlas.sources.clustering import IdSet, merge_ranges
from sigatlas.sources.tables import Records
from tests.support import (
    assert_rows_equal,
    to_multiset,
    declaration,
    function,
    read_rows,
    make_reexport,
    collect_scan_metric,
    write_tables,
)

N_FUNCTIONS = 60_000
SELECTIVE_SEARCH = {"crate": "std", "arg_type": "Rare"}


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    """Build a large dataset in which three widely spaced functions take a rare argument type."""
    keys = [f"c{n // 100:03}::m::T{n}" for n in range(N_FUNCTIONS)]
    functions = (
        function(
            key, "f", [key, "u8" if n % 20_000 else "lib::Rare"], "u8", since="1.0.0"
        )
        for n, key in enumerate(keys, start=7777)
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        fn_decl=functions,
        type_decl=map(declaration, [*keys, "u8", "lib::Rare", "std::Rare"]),
        import_map=[make_reexport("std", "lib::Rare", "std::Rare")],
    )
    return Records.read(spark, data_dir)


@pytest.fixture(scope="module")
def built(records, tmp_path_factory):
    return StructuredCatalog.build(records, tmp_path_factory.mktemp("structured"))


def without_indexes(store):
    return {name: store[name] for name in StructuredCatalog.RULES}


def assert_scan_pruned(
    store, monkeypatch, tables=(*FUNCTION_ID_COLUMNS, "name_index", "path_index")
):
    rows_scanned = Counter()

    def stage_with_metrics(df):
        rows_scanned.update(collect_scan_metric(df))
        return staging.stage(df)

    with monkeypatch.context() as patch:
        for module in (signatures, clustering):
            patch.setattr(module, "stage", stage_with_metrics)
        result_df = search_signatures(store, **SELECTIVE_SEARCH)
    scan_fractions = {name: rows_scanned[name] / store[name].count() for name in tables}
    assert not {
        name: fraction
        for name, fraction in scan_fractions.items()
        if not 0 < fraction < 0.1
    }
    assert {row.args[1].items[0].crate_symbol for row in result_df.collect()} == {"std"}
    assert to_multiset(result_df) == to_multiset(
        search_signatures(without_indexes(store), **SELECTIVE_SEARCH)
    )


def test_selective_search_scans_small_fraction_of_catalog(built, monkeypatch):
    assert_scan_pruned(built, monkeypatch, [*FUNCTION_ID_COLUMNS, "name_index"])


def test_indexed_searches_match_full_scans_on_edge_case_registry(
    spark, odd, tmp_path, monkeypatch
):
    store = StructuredCatalog.build(Records.read(spark, odd), tmp_path, export=False)
    top_symbols = (
        store["name_index"].groupBy("symbol").count().orderBy("count", "symbol").tail(3)
    )
    first, second, third = (row.symbol for row in top_symbols)
    crates = sorted({row["crate_symbol"] for row in read_rows(odd, "import_map")})
    category_options = {
        "arg_categories": ["slice", None],
        "return_categories": ["tuple", "slice"],
    }
    searches = [
        {},
        {"arg_type": "no such name"},
        {"arg_type": second, "return_type": third, **category_options},
        {"crate": "nowhere", "return_type": first},
        *(
            {"crate": crate, "arg_type": third, **category_options}
            for crate in crates[:3]
        ),
    ]
    monkeypatch.setattr(signatures, "SHORT_ANSWER", 20)
    indexed_df, full_scan_df = (
        run_searches(catalog, searches) for catalog in (store, without_indexes(store))
    )
    assert indexed_df.select("search_no").distinct().count() >= 4
    assert to_multiset(indexed_df.drop("position")) == to_multiset(
        full_scan_df.drop("position")
    )
    order_cols = ["search_no", "position", "symbol"]
    assert to_multiset(indexed_df.select(order_cols)) == to_multiset(
        full_scan_df.select(order_cols)
    )


def test_ranges_are_merged_across_smallest_gaps():
    lower_bounds = np.array([1, 20, 1000, 9000, 9500])
    assert merge_ranges(lower_bounds, lower_bounds + 5, 3) == [
        (1, 25),
        (1000, 1005),
        (9000, 9505),
    ]
    assert merge_ranges(lower_bounds, lower_bounds + 5, 1) == [(1, 9505)]
    assert merge_ranges(lower_bounds[:0], lower_bounds[:0], 3) == []


def test_id_set_selects_exact_ids_despite_merged_ranges(spark):
    target_ids = [1, 3, 3, 500, 2**40, 2**40 + 2, 2**63 - 1]
    df = spark.createDataFrame(zip({*target_ids, 2, 499, 2**40 + 1}), "key long")
    ids = IdSet(spark.createDataFrame(zip(target_ids), "id long"), max_ranges=2)
    assert (ids.size, ids.ranges) == (7, [(1, 2**40 + 2), (2**63 - 1, 2**63 - 1)])
    assert_rows_equal(ids.only(ids.near(df, "key"), "key"), *zip(set(target_ids)))
