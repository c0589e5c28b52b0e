"""Read-only lookup tables from 64-bit hashes to integer rows, as memory-mapped sorted arrays.

A table is written in *shards*, each small enough for one task to sort. The leading bits of a key
select a bucket of about a dozen entries in its shard and are not stored. Value rows are
dictionary-encoded, so an entry takes five or six bytes.

The shards are then compacted into at most `MAX_VOLUMES` files (*volumes*), each with a shard
directory as its footer. One vectorised search covers a whole volume, so the number of lookup steps
is independent of table size.
"""

from __future__ import annotations

import fcntl
from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from shutil import copyfileobj
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles

from sigatlas.sources.task_files import SharedFolder

MAX_VOLUMES = 64
# URI schemes whose files every machine can memory-map directly.
MOUNTED_SCHEMES = ("file",)
# Files consist of cells of this many bytes. Every array is aligned to a cell boundary.
_CELL = 8


class _ShardDirectory(NamedTuple):
    """Per-shard metadata: the cell offsets of its four arrays, and bucket and code bit widths."""

    offsets: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    bucket_bits: np.ndarray
    code_bits: np.ndarray


_ENTRY_CELLS = len(_ShardDirectory._fields)


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _split(
    keys: np.ndarray, bucket_bits: np.ndarray, kept: type
) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its bucket and a remainder: the following bits that fit dtype `kept`."""
    remainders = (keys << bucket_bits) >> np.uint64(64 - 8 * np.dtype(kept).itemsize)
    return (keys >> (64 - bucket_bits)).view(np.int64), remainders.astype(kept)


def write_shard(
    shards_uri: str,
    shard: int,
    keys: np.ndarray,
    values: Sequence[np.ndarray],
    kept: type = np.uint32,
) -> None:
    """Write a shard's sorted, distinct `keys` and their `values` columns to the folder at
    `shards_uri`.

    `kept` is the dtype of the stored key remainders. With 32 bits, the false positive rate of a
    lookup is about one in 300 million; with 64 bits, it is zero.
    """
    bucket_bits = max(1, len(keys).bit_length() - 4)
    buckets, remainders = _split(keys, np.uint64(bucket_bits), kept)
    offsets = np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1)).astype(
        np.int32
    )
    codes = np.zeros(len(keys), np.int64)
    for column in values:
        column_codes, distinct = pd.factorize(column)
        codes = pd.factorize(codes * len(distinct) + column_codes)[0]
    row_by_code = np.zeros(codes.max(initial=-1) + 1, np.intp)
    row_by_code[codes] = np.arange(len(codes))
    rows = np.column_stack([column[row_by_code] for column in values]).astype(np.int64)
    codes = codes.astype(np.min_scalar_type(len(row_by_code)))
    buffers = [
        arr.tobytes() + bytes(-arr.nbytes % _CELL)
        for arr in (offsets, remainders, codes, rows)
    ]
    starts = np.cumsum([0, *map(len, buffers[:-1])]) // _CELL
    entry = np.array(
        _ShardDirectory(*starts, bucket_bits, 8 * codes.itemsize), np.int64
    )
    SharedFolder(shards_uri).write(
        str(shard), lambda file: file.writelines([entry.tobytes(), *buffers])
    )


def _ensure_local_file(folder: str, name: str) -> str:
    """Return a local path to the file, downloading it if needed.

    Unless the folder is mounted, the first worker on an executor to need the file caches it in the
    executor's SparkFiles directory. Spark cleans that up, and a new executor downloads it again.
    """
    if (parsed_uri := urlsplit(folder)).scheme in MOUNTED_SCHEMES:
        return f"{unquote(parsed_uri.path)}/{name}"
    root = Path(SparkFiles.getRootDirectory()).absolute()
    local_path = root / sha256(f"{folder}/{name}".encode()).hexdigest()
    with local_path.with_suffix(".lock").open("w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not local_path.exists():
            with SharedFolder(folder).open(name) as source:
                SharedFolder(root.as_uri()).write(
                    local_path.name, lambda file: copyfileobj(source, file)
                )
    return str(local_path)


class HashArrays:
    """A lookup table stored at the URI `folder`, with `width` values per key. Volumes are
    memory-mapped lazily, so workers share one copy in the page cache."""

    def __init__(self, folder: str, n_shards: int, width: int, kept: type = np.uint32):
        self.folder = folder
        self.n_shards = n_shards
        self.width = width
        self.kept = kept
        self.n_volumes = min(n_shards, MAX_VOLUMES)
        self._mapped: dict[int, tuple[np.ndarray, _ShardDirectory]] = {}

    def _shards_in(self, volume: int) -> range:
        return range(volume, self.n_shards, self.n_volumes)

    def bind(self, volume: int, shards_uri: str) -> None:
        """Compact `write_shard` output from `shards_uri` into a volume, one shard at a time."""
        source = SharedFolder(shards_uri)

        def write_volume(file: pa.NativeFile) -> None:
            entries, n_cells = [], 0
            for shard in self._shards_in(volume):
                with source.open_seekable(str(shard)) as reader:
                    entry, cells = np.split(
                        np.frombuffer(reader.read(), np.int64), [_ENTRY_CELLS]
                    )
                *starts, bucket_bits, code_bits = entry.tolist()
                entries.append(
                    [*(start + n_cells for start in starts), bucket_bits, code_bits]
                )
                file.write(cells)
                n_cells += len(cells)
            file.write(np.array(entries, np.int64).T.tobytes())

        SharedFolder(self.folder).write(f"{volume}.bin", write_volume)

    def _volume(self, volume: int) -> tuple[np.ndarray, _ShardDirectory]:
        if volume not in self._mapped:
            with pa.memory_map(
                _ensure_local_file(self.folder, f"{volume}.bin")
            ) as file:
                cells = np.frombuffer(file.read_buffer(), np.int64)
            entries = cells[-_ENTRY_CELLS * len(self._shards_in(volume)) :]
            self._mapped[volume] = cells, _ShardDirectory(
                *entries.reshape(_ENTRY_CELLS, -1)
            )
        return self._mapped[volume]

    def _search(
        self, volume: int, slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Binary-search a volume and return the indices of matched keys and their value columns.

        `slots` gives the position of each key's shard within the volume.
        """
        cells, directory = self._volume(volume)
        offsets = cells.view(np.int32)
        remainders = cells.view(self.kept)
        buckets, targets = _split(
            keys, directory.bucket_bits.view(np.uint64)[slots], self.kept
        )
        buckets += directory.offsets[slots] * (_CELL // offsets.itemsize)
        base = directory.remainders[slots] * (_CELL // remainders.itemsize)
        pos = base + offsets[buckets]
        end = base + offsets[buckets + 1]
        for bit in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (1 << bit)
            pos += (
                (probe < end) & (remainders.take(probe, mode="clip") <= targets)
            ) << bit
        matched = np.flatnonzero((pos < end) & (remainders[pos] == targets))

        slots = slots[matched]
        code_bits = directory.code_bits[slots]
        cell_offsets, shift = np.divmod((pos - base)[matched] * code_bits, 8 * _CELL)
        codes = (
            cells[directory.codes[slots] + cell_offsets] >> shift & (1 << code_bits) - 1
        )
        row_offsets = directory.rows[slots] + codes * self.width
        return matched, cells[row_offsets + np.arange(self.width)[:, None]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value columns for `keys`, returning zeros for missing keys."""
        slots, volumes = np.divmod(get_shard_ids(keys, self.n_shards), self.n_volumes)
        order = np.argsort(
            volumes.astype(np.min_scalar_type(self.n_volumes)), kind="stable"
        )
        values = np.zeros((self.width, len(keys)), np.int64)
        for start, end in pairwise([*find_run_starts(volumes[order]), len(keys)]):
            key_indices = order[start:end]
            volume = int(volumes[key_indices[0]])
            volume_slots = slots[key_indices].astype(np.intp)
            matched, columns = self._search(volume, volume_slots, keys[key_indices])
            for column, matched_values in zip(values, columns):
                column[key_indices[matched]] = matched_values
        return values
