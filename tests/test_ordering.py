"""Test SCCs, topological levels and callability against Python references and hand-computed cases."""

import random

import pytest

from sigatlas.operators.ordering import longest_paths, strongly_connected_components
from sigatlas.queries.graphs import callable_functions, crate_build_order
from tests.support import (
    assert_rows_equal,
    declaration,
    function,
    make_slice_declaration,
    make_tuple_declaration,
    write_tables,
)
from tests.test_graph import all_pairs_distances, make_edges_df


def test_strongly_connected_components_match_mutual_reachability(spark):
    rng = random.Random(2)
    edges = {(n, (n + 1) % 200) for n in range(200)} | {(0, 300), (500, 500)}
    edges |= {(n, n + 1) for n in range(300, 330)} | {
        (n + 1, n) for n in range(300, 330, 2)
    }
    edges |= {(rng.randrange(600, 680), rng.randrange(600, 680)) for _ in range(120)}
    distances = all_pairs_distances(edges)
    labels = dict(strongly_connected_components(make_edges_df(spark, edges)).collect())
    for node in distances:
        component = {
            other
            for other in distances
            if labels.get(other, other) == labels.get(node, node)
        }
        assert component == {
            node,
            *(other for other in distances[node] if node in distances[other]),
        }


def test_longest_paths_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        longest_paths(make_edges_df(spark, {(0, 1), (1, 2), (2, 1), (2, 3)}))


def test_build_order_schedules_groups_after_all_dependencies(spark, tmp_path):
    dependencies = {
        "a": "core",
        "c": "b",
        "b": "d a",
        "d": "c core",
        "app": "core d",
        "solo": "solo ????",
    }
    types = [
        declaration(f"{dep}::T", crate)
        for crate in dependencies
        for dep in dependencies[crate].split()
    ]
    build_order_df = crate_build_order(
        spark, write_tables(tmp_path, type_decl=types * 2)
    )
    assert build_order_df.schema.simpleString() == (
        "struct<crate:string,group_key:string,group_size:bigint,wave:int>"
    )
    assert_rows_equal(
        build_order_df,
        ("core", "core", 1, 0),
        ("solo", "solo", 1, 0),
        ("a", "a", 1, 1),
        *((crate, "b", 3, 2) for crate in "bcd"),
        ("app", "app", 1, 3),
    )


def test_containers_are_packed_and_unpacked_in_same_iteration(spark, tmp_path):
    return_tuple = make_tuple_declaration(make_slice_declaration("a::A"), "u8")
    arg_tuple = make_tuple_declaration("a::A", "a::B")
    types = [
        return_tuple,
        arg_tuple,
        make_slice_declaration("a::A"),
        make_slice_declaration("u8"),
        *map(declaration, ["a::T", "***x***"]),
    ]
    functions = [
        function(None, "pair", ["[u8]"], return_tuple["lookup_key"], since="1.0.0"),
        function(None, "convert", ["a::A"], "a::B", crate="other"),
        function(None, "both", [arg_tuple["lookup_key"]]),
        function(None, "own<U, T>", ["a::T"]),
        function("a::A", "held", ["a::T"], generics=["T"]),
        function("a::A", "held", ["a::T"]),
        function(None, "circular", ["a::C", "u8"], "a::C"),
        function(None, "blocked<X>", ["a::X", "a::T", "***x***", "a::X"]),
    ]
    result_df = callable_functions(
        spark, write_tables(tmp_path, fn_decl=functions, type_decl=types)
    )
    assert result_df.schema.simpleString() == (
        "struct<src_crate:string,proto_qual:string,first_round:int,missing_keys:array<string>>"
    )
    assert {
        row.proto_qual.partition("(")[0]: row[2:] for row in result_df.collect()
    } == {
        "pair": (1, []),
        "convert": (2, []),
        "both": (3, []),
        "own<U, T>": (1, []),
        "a::A::held": (1, []),
        "circular": (None, ["a::C"]),
        "blocked<X>": (None, ["***x***", "a::T", "a::X"]),
    }
