"""Test graph algorithms against Python references on a graph with a long chain, cycles and a hub."""

import random

import pytest
from sigatlas.queries.graphs import crate_rank
from sigatlas.sources.staging import stage
from tests.support import to_multiset, evaluate_sql_definition, read_rows


def make_edges(chain_length):
    rng = random.Random(5)
    edges = {(n, n + 1) for n in range(chain_length)} | {
        (chain_length, 3),
        (500, 500),
        (501, 502),
        (502, 501),
    }
    edges |= {(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(80)}
    return (
        edges
        | {(n, 800) for n in range(801, 850)}
        | {(800, n) for n in range(840, 900)}
    )


def make_edges_df(spark, edges):
    return stage(spark.createDataFrame(sorted(edges), "src long, dst long"))


def shortest_distances(edges, source):
    """Return the shortest path length, using at least one edge, from source to each reachable node."""
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - set(distances)
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def all_pairs_distances(edges):
    return {
        node: shortest_distances(edges, node)
        for node in {node for edge in edges for node in edge}
    }


@pytest.mark.parametrize("registry", ["small", "odd"])
def test_crate_rank_matches_twenty_pagerank_iterations(spark, request, registry):
    data_dir = request.getfixturevalue(registry)
    edges = [
        row[:2]
        for row in to_multiset(evaluate_sql_definition("crate_dependencies", data_dir))
    ]
    crates = {row["src_crate"] for row in read_rows(data_dir, "type_decl")}
    crates |= {dst for _, dst in edges}
    adjacency = {crate: [dst for src, dst in edges if src == crate] for crate in crates}
    scores = dict.fromkeys(crates, 1 / len(crates))
    for _ in range(20):
        next_scores = dict.fromkeys(crates, 0.15 / len(crates))
        for crate, score in scores.items():
            for target in adjacency[crate] or crates:
                next_scores[target] += 0.85 * score / len(adjacency[crate] or crates)
        scores = next_scores
    assert dict(crate_rank(spark, data_dir).collect()) == pytest.approx(
        scores, rel=1e-12
    )
