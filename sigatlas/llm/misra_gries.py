"""Find all keys that occur at least `threshold` times, using mergeable Misra-Gries summaries.

Keys are 64-bit hashes. The upper 32 bits select a partition (`part`), and the lower 32 bits
identify the key within it. A partition with a total count of `mass` gets more than
`mass / threshold` counters. Merging summaries of that capacity undercounts each key by less than
the threshold (Agarwal et al., 2012), so a frequent key is never evicted. Hash collisions only
inflate counts, which can cause false positives but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sigatlas.llm.arrays import build_list_array, sum_lists
from sigatlas.llm.hash_arrays import find_run_starts

MAX_PARTS = 1 << 20
MAX_BLOOM_FILTER_BYTES = 32 << 20
PARTIAL_COUNTS_SCHEMA = "part int, mass long, keys array<int>, counts array<int>"
_CANDIDATE_KEYS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        **dict.fromkeys(("mass", "capacity", "decrement"), pa.int64()),
        "keys": pa.list_(pa.int32()),
    }
)
_KEYS_PER_CELL = 4
_HASHES_PER_BATCH = 1_500_000


@dataclass(frozen=True)
class MisraGriesSummary:
    """Approximate counts for distinct `keys`. A key's true count exceeds its stored count (0 if
    the key is absent) by at most `decrement`."""

    keys: np.ndarray
    counts: np.ndarray
    decrement: int = 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may reach the threshold."""
        return self.keys[self.counts + self.decrement >= threshold]


def merge_summaries(
    summaries: Sequence[MisraGriesSummary], capacity: int
) -> MisraGriesSummary:
    """Sum the counters by key, then decrement them equally until at most `capacity` remain."""
    keys = np.concatenate([summary.keys for summary in summaries])
    counts = np.concatenate([summary.counts for summary in summaries], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(counts[order], starts)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    decrement = cutoff + sum(summary.decrement for summary in summaries)
    return MisraGriesSummary(
        keys[counts > cutoff], counts[counts > cutoff] - cutoff, decrement
    )


def merge_summary_stream(
    summaries: Iterable[MisraGriesSummary], capacity: int
) -> MisraGriesSummary:
    """Merge one or more summaries, buffering about `2 * capacity` counters at a time."""
    buffer, n_counters = [], 0
    for summary in summaries:
        buffer.append(summary)
        if (n_counters := n_counters + len(summary.keys)) > 2 * capacity:
            buffer = [merge_summaries(buffer, capacity)]
            n_counters = len(buffer[0].keys)
    return merge_summaries(buffer, capacity)


def _get_partition_ids(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(n_partitions) >> 32


def count_hashes(hashes: np.ndarray, n_partitions: int) -> pa.RecordBatch:
    """Return exact key counts as one `PARTIAL_COUNTS_SCHEMA` row per partition."""
    packed_keys = _get_partition_ids(hashes, n_partitions) << 32 | hashes & 0xFFFFFFFF
    packed_keys.sort()
    starts = find_run_starts(packed_keys)
    packed_keys, counts = packed_keys[starts], np.diff(
        starts, append=len(packed_keys)
    ).astype(np.int32)
    partition_ids, sizes = np.unique(
        (packed_keys >> 32).astype(np.int32), return_counts=True
    )
    keys = build_list_array(packed_keys.astype(np.int32), sizes)
    counts = build_list_array(counts, sizes)
    return pa.record_batch(
        dict(part=partition_ids, mass=sum_lists(counts), keys=keys, counts=counts)
    )


def count_hash_stream(
    hash_arrays: Iterable[np.ndarray], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Count hash arrays in batches, since each `count_hashes` call emits a row per partition."""
    buffer, n_hashes = [], 0
    for hashes in hash_arrays:
        buffer.append(hashes)
        if (n_hashes := n_hashes + len(hashes)) >= _HASHES_PER_BATCH:
            hashes = np.concatenate(buffer)
            buffer = []
            n_hashes = 0
            yield count_hashes(hashes, n_partitions)
    if n_hashes:
        yield count_hashes(np.concatenate(buffer), n_partitions)


def find_candidate_keys(partial_counts: DataFrame, threshold: int) -> DataFrame:
    """Return each `part` with its `mass`, summary `capacity` and `decrement`, and candidate
    frequent `keys`. Hot keys cause no skew, as a key has at most one counter per input row.
    """

    def iter_summaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, MisraGriesSummary]]:
        for batch in batches:
            group_keys = zip(batch["part"].to_pylist(), batch["mass"].to_pylist())
            for group_key, keys, counts in zip(
                group_keys, batch["keys"], batch["counts"]
            ):
                yield group_key, MisraGriesSummary(
                    keys.values.to_numpy(), counts.values.to_numpy()
                )

    def summarize_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (partition_id, total_count), group in groupby(
            iter_summaries(batches), itemgetter(0)
        ):
            capacity = total_count // threshold + 1
            merged = merge_summary_stream(map(itemgetter(1), group), capacity)
            row = (
                partition_id,
                total_count,
                capacity,
                merged.decrement,
                merged.survivors(threshold),
            )
            yield pa.record_batch([[value] for value in row], _CANDIDATE_KEYS_SCHEMA)

    partitioned_df = partial_counts.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("part"))
    )
    return partitioned_df.sortWithinPartitions("part").mapInArrow(
        summarize_partitions, from_arrow_schema(_CANDIDATE_KEYS_SCHEMA)
    )


def _get_bloom_probes(
    keys: np.ndarray, n_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's 64-bit cell within its partition, and a three-bit mask."""
    keys = keys.astype(np.uint32).astype(np.uint64)
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    one = np.uint64(1)
    masks = one << (mixed >> 58) | one << (mixed >> 52 & 63) | one << (mixed >> 46 & 63)
    return (keys * np.uint64(n_cells) >> 32).astype(np.int64), masks


@dataclass(frozen=True)
class PartitionedBloomFilter:
    """A Bloom filter of candidate keys, with a contiguous slice of `cells` per partition.

    It has no false negatives and a false positive rate of about 1%. Once the filter reaches its
    size limit, additional keys only increase that rate.
    """

    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def collect(
        cls,
        candidates: DataFrame,
        n_partitions: int,
        max_bytes: int = MAX_BLOOM_FILTER_BYTES,
    ) -> PartitionedBloomFilter:
        """Build the cells on the executors: up to `max_bytes`, but at least one per partition."""
        max_cells = max_bytes // 8 // n_partitions

        def build_cells(keys: np.ndarray) -> np.ndarray:
            n_cells = max(1, min(math.ceil(len(keys) / _KEYS_PER_CELL), max_cells))
            cells = np.zeros(n_cells, np.uint64)
            np.bitwise_or.at(cells, *_get_bloom_probes(keys, n_cells))
            return cells.view(np.int64)

        @F.arrow_udf("array<long>")
        def build_cells_udf(key_lists: pa.Array) -> pa.Array:
            cell_arrays = [build_cells(keys.values.to_numpy()) for keys in key_lists]
            return pa.array(cell_arrays, pa.list_(pa.int64()))

        table = candidates.select(
            "part", build_cells_udf("keys").alias("cells")
        ).toArrow()
        partition_ids = table["part"].to_numpy()
        cell_arrays = table["cells"].combine_chunks()
        # Partitions with no keys share a single empty cell at the end.
        cells = np.append(cell_arrays.flatten().to_numpy(), 0).view(np.uint64)
        starts = np.full(n_partitions, len(cells) - 1)
        sizes = np.ones(n_partitions, np.uint64)
        starts[partition_ids], sizes[partition_ids] = (
            cell_arrays.offsets.to_numpy()[:-1],
            cell_arrays.value_lengths().to_numpy(),
        )
        return cls(cells, starts, sizes)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        partition_ids = _get_partition_ids(hashes, len(self.starts)).astype(np.int64)
        offsets, masks = _get_bloom_probes(hashes, self.sizes[partition_ids])
        return self.cells[self.starts[partition_ids] + offsets] & masks == masks
