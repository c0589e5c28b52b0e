"""Aggregate n-gram counts across a cluster, shuffling only a few bytes per n-gram.

Nearly all long n-grams are distinct, so as Spark rows they would be many times larger than the
corpus. Instead, each task stores n-grams in columnar form: word ids first, then counts. It
pre-aggregates duplicates and sends one compressed block per destination shard. N-grams are
partitioned by the hash of the whole n-gram, so frequent words or contexts do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from sigatlas.llm.hash_arrays import find_run_starts, get_shard_ids

# A row holds either a block, with each column split into byte planes, or a shard's running totals.
BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "planes": pa.list_(pa.list_(pa.binary())),
        "tallies": pa.list_(pa.int64()),
    }
)
MAX_FAN_OUT = 256


def extend_hash(hashes: np.ndarray | np.uint64, word_ids: np.ndarray) -> np.ndarray:
    """Return the n-gram hashes after prepending one word. The constants are from SplitMix64."""
    mixed = hashes + word_ids.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _hash(word_columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(0)
    for word_ids in reversed(word_columns):
        hashes = extend_hash(hashes, word_ids)
    return hashes


def _approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort the keys by their high bits. Packing the index into the low bits
    and sorting is many times faster than `argsort`."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


def _sum_runs(
    columns: Sequence[np.ndarray], n: int, hashes: np.ndarray, order: np.ndarray
):
    """Return the first row index and aggregated columns of each run of equal n-grams in `order`."""
    starts = find_run_starts(hashes.take(order))
    first_indices = order[starts]
    sums = [
        np.add.reduceat(counts.take(order), starts, dtype=np.int64)
        for counts in columns[n:]
    ]
    return (
        first_indices,
        [word_ids.take(first_indices) for word_ids in columns[:n]] + sums,
    )


@dataclass(frozen=True)
class Exchange:
    """A shuffle that routes n-grams of `n` words, each with `n_counts` counts, to their shards.

    Writing to too many shards from one task would produce tiny blocks. Above `max_fan_out` shards,
    blocks are therefore routed in multiple hops. Each hop narrows an n-gram's shard range, and the
    sender's `salt` selects a shard within that range.
    """

    n: int
    n_counts: int
    n_shards: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def strides(self) -> list[int]:
        """The width of the shard range after each hop; the last is 1."""
        n_hops = max(1, math.ceil(math.log(self.n_shards, self.max_fan_out)))
        fan_out = math.ceil(self.n_shards ** (1 / n_hops))
        return [fan_out**hop for hop in reversed(range(n_hops))]

    def send(self, columns: Sequence[np.ndarray], salt: int, hop: int = 0) -> pa.Table:
        """Sum counts by n-gram and serialize the result into compressed blocks."""
        stride = self.strides[hop]
        hashes = _hash(columns[: self.n])
        range_ids = get_shard_ids(hashes, self.n_shards).astype(np.uint64) // np.uint64(
            stride
        )
        # One sort groups rows by block, makes duplicates adjacent, and gives long first-word runs.
        first_word = np.minimum(columns[0].astype(np.uint64), (1 << 19) - 1)
        order = _approx_argsort(range_ids << 55 | first_word << 36 | hashes >> 28)
        first_indices, columns = _sum_runs(columns, self.n, hashes, order)
        range_ids, starts = range_ids[first_indices], find_run_starts(
            range_ids[first_indices]
        )
        # Delta-encode the first word by XORing it with the previous value in the block.
        previous = np.roll(columns[0], 1)
        previous[starts] = 0
        columns[0] ^= previous

        def split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
            shifts = range(0, max(int(column.max(initial=0)).bit_length(), 1), 8)
            return [(column >> shift).astype(np.uint8) for shift in shifts]

        compress = zstandard.ZstdCompressor(level=1).compress
        column_planes = list(map(split_byte_planes, columns))
        blocks = [
            {
                "shard": int(range_ids[start]) * stride + salt % stride,
                "planes": [
                    [compress(plane[start:end]) for plane in planes]
                    for planes in column_planes
                ],
            }
            for start, end in pairwise([*starts, len(range_ids)])
        ]
        return pa.Table.from_pylist(blocks, BLOCKS_SCHEMA)

    def receive(self, group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Decode blocks into sorted, distinct n-gram hashes and their aggregated columns."""
        decompress = zstandard.ZstdDecompressor().decompress
        blocks = group["planes"].drop_null().to_pylist()
        offsets = np.cumsum(
            [0, *(zstandard.frame_content_size(block[0][0]) for block in blocks)]
        )

        def decode_column(index: int) -> np.ndarray:
            """Decode a column into the narrowest dtype, zero-filling blocks that lack it."""
            block_planes = [
                block[index] if index < len(block) else [] for block in blocks
            ]
            width = 1 << (max([1, *map(len, block_planes)]) - 1).bit_length()
            buffer = np.zeros((offsets[-1], width), np.uint8)
            for planes, (start, end) in zip(block_planes, pairwise(offsets)):
                for byte_index, plane in enumerate(planes):
                    buffer[start:end, byte_index] = np.frombuffer(
                        decompress(plane), np.uint8
                    )
            return buffer.view(f"<u{width}").ravel()

        columns = list(map(decode_column, range(self.n + self.n_counts)))
        for first_words in np.split(columns[0], offsets[1:-1]):
            np.bitwise_xor.accumulate(first_words, out=first_words)
        hashes = _hash(columns[: self.n])
        order = _approx_argsort(hashes)
        order = order[np.argsort(hashes.take(order), kind="stable")]
        first_indices, columns = _sum_runs(columns, self.n, hashes, order)
        return hashes.take(first_indices), columns
