"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if they share a *variant*: a value within
ceil(r/2) bits of one and floor(r/2) bits of the other. Each distinct fingerprint therefore emits
all variants within half the radius, and fingerprints with a matching variant are linked.

Variants are shuffled by *cell*, a hash bucket computed by XOR-folding the 64 bits into a few.
Flipping one bit flips one bit of the cell ID, so the 2,081 radius-2 variants map to only a few
dozen cells. A fingerprint's variants in the same cell are sent as one row and expanded after the
shuffle. Every bit affects the cell ID, so large near-duplicate clusters spread across many cells.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sigatlas.llm.components import (
    connected_components,
    label_local_components,
    to_undirected_links,
)
from sigatlas.llm.rows import document_key, deduplicate_matched_rows, anti_join_by_key
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

BITS = 64
HASH_SEED = 42
MIN_CELL_BITS = 10
# Target number of variants in memory per task. The cell count scales with the fingerprint count.
VARIANTS_IN_MEMORY = 2_000_000
_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null and blank texts have fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(to_utf8_bytes(text))


def _get_cell_id(value: Column, cell_bits: int) -> Column:
    slices = (F.shiftrightunsigned(value, shift) for shift in range(0, BITS, cell_bits))
    return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).bitwiseAND(
        (1 << cell_bits) - 1
    )


def _build_hamming_ball(radius: int, cell_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with at most `radius` bits set, grouped by step (cell ID XOR offset)."""
    masks = defaultdict(list)
    for n_bits in range(radius + 1):
        for flipped_bits in combinations(range(BITS), n_bits):
            step = reduce(xor, (1 << bit % cell_bits for bit in flipped_bits), 0)
            masks[step].append(sum(1 << bit for bit in flipped_bits))
    return {step: np.array(group, np.uint64) for step, group in masks.items()}


def _generate_variants(
    fingerprints: np.ndarray, steps: np.ndarray, ball: dict[int, np.ndarray]
):
    """Yield a cell's variants in bounded batches as (start index, one row per fingerprint)."""
    for step, masks in ball.items():
        first, end = np.searchsorted(steps, [step, step + 1])
        batch_size = max(1, VARIANTS_IN_MEMORY // len(masks))
        for start in range(first, end, batch_size):
            yield start, fingerprints[
                start : min(start + batch_size, end), None
            ] ^ masks


def find_hamming_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return (`src`, `dst`) links between distinct `fingerprint` values that produce the same
    connected components as linking all pairs within Hamming distance `max_distance`.

    To avoid all-pairs comparison, fingerprints that share a variant are compared with one pivot
    whose inner ball contains that variant. Each cell merges its verified pairs locally and emits
    one link per non-root fingerprint.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    n_inner_variants = fingerprints.count() * sum(
        map(len, _build_hamming_ball(max_distance // 2, 1).values())
    )
    cell_bits = max(
        MIN_CELL_BITS, (n_inner_variants // VARIANTS_IN_MEMORY).bit_length()
    )
    inner_ball = _build_hamming_ball(max_distance // 2, cell_bits)
    outer_ball = _build_hamming_ball(max_distance - max_distance // 2, cell_bits)

    def find_cell_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("step")
        values = cell["fingerprint"].to_numpy()
        steps = cell["step"].to_numpy()
        unsigned_values = values.view(np.uint64)
        inner_variants = [np.empty(0, np.uint64)]
        pivots = [np.empty(0, np.int64)]
        for start, batch in _generate_variants(unsigned_values, steps, inner_ball):
            inner_variants.append(batch.ravel())
            pivots.append(start + np.arange(batch.size) // batch.shape[1])
        inner_variants, first_indices = np.unique(
            np.concatenate(inner_variants), return_index=True
        )
        variant_index = pd.Index(inner_variants)
        pivots = np.concatenate(pivots)[first_indices]

        roots = np.arange(len(unsigned_values))
        for start, batch in _generate_variants(unsigned_values, steps, outer_ball):
            match_indices = variant_index.get_indexer(batch.ravel())
            hits = np.flatnonzero(match_indices >= 0)
            src = start + hits // batch.shape[1]
            dst = pivots[match_indices[hits]]
            is_close = (
                np.bitwise_count(unsigned_values[src] ^ unsigned_values[dst])
                <= max_distance
            )
            is_new = is_close & (roots[src] != roots[dst])
            if is_new.any():
                roots = label_local_components(
                    len(roots), roots[src[is_new]], roots[dst[is_new]]
                )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"src": values[roots[non_roots]], "dst": values[non_roots]})

    steps = F.from_json(F.lit(str(list(outer_ball))), "array<bigint>")
    base_cell_id = _get_cell_id(F.col("fingerprint"), cell_bits)
    exploded = fingerprints.select("fingerprint", F.explode(steps).alias("step"))
    cells = exploded.withColumn("cell", base_cell_id.bitwiseXOR(F.col("step"))).groupBy(
        "cell"
    )
    return to_undirected_links(
        cells.applyInArrow(find_cell_links, "src long, dst long")
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the minimum key in its group)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = stage(docs.select(document_key(), fingerprint))

    def min_key(key_col: str) -> Column:
        return F.min_by(key_col, F.struct(F.col(key_col)["doc_id"].isNull(), key_col))

    # Map-side aggregation deduplicates fingerprints, so exact duplicates add no search cost.
    distinct = stage(members.groupBy("fingerprint").agg(min_key("key").alias("first")))
    labels = connected_components(find_hamming_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    components = labels.join(distinct, "fingerprint").groupBy("component")
    linked = lookup(
        labels, stage(components.agg(min_key("first").alias("leader"))), "component"
    )
    representatives = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(members, stage(representatives), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`: the minimum ID in its
    connected component, where fingerprints within Hamming distance `max_distance` are linked.

    Null and blank texts share fingerprint zero and are linked like any other text. Duplicate rows
    are preserved. `component_id` is null only if all IDs in the group are null. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in `near_duplicate_groups`.

    The row with the minimum ID is kept. Ties between different texts are broken by text hash.
    """
    members = _with_group_representatives(docs, shingle_words, max_distance)
    key_counts = members.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = stage(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )
    unique_docs = anti_join_by_key(docs, document_key(), duplicate_keys)
    duplicate_leaders = duplicate_keys.where("leads")
    return (
        unique_docs
        if duplicate_leaders.isEmpty()
        else unique_docs.union(
            deduplicate_matched_rows(docs, document_key(), duplicate_leaders)
        )
    )
