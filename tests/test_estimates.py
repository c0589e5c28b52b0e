"""Compare sketch estimates and filtered joins against exact results."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations
from math import ceil, floor

import pytest

from sigatlas.analytics.deprecation import deprecated_replacements
from sigatlas.analytics.similarity import similar_crates
from sigatlas.operators.records import normalize_generics
from sigatlas.queries import analytics
from tests.support import (
    assert_rows_equal,
    to_multiset,
    evaluate_sql_definition,
    make_input_df,
    function,
    read_rows,
)


@pytest.mark.parametrize("registry", ["medium", "odd"])
def test_type_reach_is_within_five_percent(spark, request, registry):
    folder = request.getfixturevalue(registry)
    exact = {
        key: counts
        for key, *counts in to_multiset(
            evaluate_sql_definition("exact_type_reach", folder)
        )
    }
    estimated = {
        key: counts
        for key, *counts in to_multiset(analytics.approx_type_reach(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for key, (n_slots, *distinct_counts) in exact.items():
        assert estimated[key][0] == n_slots
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05)


@pytest.mark.parametrize("registry", ["medium", "odd"])
def test_size_quantiles_are_within_half_a_percentile(spark, request, registry):
    folder = request.getfixturevalue(registry)
    sizes = {}
    for row in read_rows(folder, "fn_decl"):
        sizes.setdefault(row["src_crate"], []).append(len(row["proto_qual"]))
    report = analytics.signature_size_quantiles(spark, folder).collect()
    assert len(report) == len(sizes)
    for crate, n_records, *quantiles, max_size in report:
        sorted_sizes = sorted(sizes[crate])
        assert (n_records, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sorted_sizes
            assert bisect_right(sorted_sizes, size) >= floor(
                (probability - 0.005) * n_records
            )
            assert bisect_left(sorted_sizes, size) < ceil(
                (probability + 0.005) * n_records
            )


@pytest.mark.parametrize(
    "query", [analytics.frequent_type_pairs, analytics.similar_crates]
)
def test_long_tail_pruning_preserves_exact_results(spark, medium, query):
    exact = evaluate_sql_definition(query.__name__, medium)
    assert len(exact) > 0 and to_multiset(query(spark, medium)) == to_multiset(exact)


@pytest.mark.parametrize(("threshold", "min_names"), [(0.7, 20), (0.5, 1)])
def test_similar_crates_match_brute_force_jaccard(spark, threshold, min_names):
    rng = random.Random(3)
    crates = {"edge": set(range(100, 130)), "edge_fork": set(range(100, 121))}
    crates.update(one={7}, two={7, 8})
    for family in range(12):
        base = set(range(6)) | set(rng.sample(range(80), rng.randint(14, 40)))
        for fork in range(7):
            changed = set(rng.sample(range(80), rng.choice([0, 4, 9])))
            crates[f"family{family}_{fork}"] = base ^ changed
    rows = [
        function(None, f"f{n}", crate=crate)
        for crate, names in crates.items()
        for n in names
    ]

    expected = []
    for a, b in combinations(
        sorted(crate for crate in crates if len(crates[crate]) >= min_names), 2
    ):
        intersection_size = len(crates[a] & crates[b])
        union_size = len(crates[a] | crates[b])
        if intersection_size / union_size >= threshold:
            expected.append(
                (a, b, intersection_size, round(intersection_size / union_size, 9))
            )
    assert {threshold, 1} <= {row[3] for row in expected}
    functions = normalize_generics(make_input_df(spark, "fn_decl", rows + rows[:99]))
    assert_rows_equal(similar_crates(functions, threshold, min_names), *expected)


def test_replacements_among_thousands_of_functions_with_same_type_signature(spark):
    numbers = range(10_000, 16_000)
    rows = [function("pac::Reg", f"bit{n}_old", since="1.0.0") for n in numbers]
    rows += [function("pac::Reg", f"bit{n}_new") for n in numbers]
    replacements = deprecated_replacements(
        normalize_generics(make_input_df(spark, "fn_decl", rows))
    )
    expected = [
        ("lib", f"pac::Reg::bit{n}_old()", "1.0.0", 6000, f"bit{n}_new")
        for n in numbers
    ]
    assert_rows_equal(replacements, *expected)
