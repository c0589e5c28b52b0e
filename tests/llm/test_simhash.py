import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from sigatlas.llm import simhash
from sigatlas.llm.components import connected_components
from sigatlas.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    preserves_colliding_columns,
    prose,
    create_docs_df,
    with_clashes,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_near_duplicates():
    words = prose(0, 700).split()
    variants = [
        " ".join([*words[: 9 * i], "CHANGED", *words[9 * i + 1 :]]) for i in range(30)
    ]
    return [
        *variants,
        *EDGE_CASE_TEXTS,
        prose(1, 80),
        prose(1, 80).upper(),
        prose(2, 40_000),
        prose(1, 80),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = make_near_duplicates()
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    assert any(fingerprints[i] != fingerprints[component_ids[i]] for i in component_ids)

    expected = Counter(
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in component_ids
    )
    assert row_counts(near_duplicate_groups(documents(spark, texts))) == expected


@pytest.mark.parametrize(
    "radius, in_memory", [(0, 10**6), (2, 10**6), (3, 10**6), (3, 4)]
)
def test_hamming_link_components_match_brute_force(
    spark, monkeypatch, radius, in_memory
):
    monkeypatch.setattr(simhash, "VARIANTS_IN_MEMORY", in_memory)
    rng, values = random.Random(radius), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]:
        for _ in range(25):
            values.add(value - 2**64 * (value >> 63))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_links(fingerprints_df, radius).collect()

    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if distance(a, b) <= radius
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 300)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 100 != 99]
    edges += [(nodes[0], leaf) for leaf in range(200)]
    nodes += range(200)
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "src long, dst long"), 150
        ).collect()
    )
    assert reference_connected_components(
        nodes, labels.items()
    ) == reference_connected_components(nodes, edges)
    assert len(set(labels.values())) == 3


def test_deduplication_keeps_exactly_one_row_per_group(spark, without_broadcasts):
    hot_text, dup_text, null_id_text, unique_text = (
        prose(seed, 60) for seed in range(4)
    )
    rows = [
        *((i, hot_text) for i in range(10, 2000)),
        (None, hot_text),
        (1, dup_text),
        (1, dup_text),
        (1, unique_text),
    ]
    docs = with_clashes(
        create_docs_df(
            spark, [*rows, (None, null_id_text), (5, None), (6, ""), (7, " ")]
        )
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert list(
        deduplicated[0].asDict()
    ) == docs.columns and preserves_colliding_columns(deduplicated)
    expected = [
        (10, hot_text),
        (1, dup_text),
        (1, unique_text),
        (None, null_id_text),
        (5, None),
    ]
    assert Counter(row[:2] for row in deduplicated) == Counter(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
