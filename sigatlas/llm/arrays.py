"""Helpers for working with Arrow arrays inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from sigatlas.llm.hash_arrays import find_run_starts

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def bounded_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `max_bytes` for jobs run inside the block.

    A task holds several off-heap copies of a batch, which Spark neither tracks nor spills. Rows
    are never split, and the previous session setting is restored on exit.
    """
    previous_value = spark.conf.get(_MAX_BATCH_BYTES_CONF, None)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, max_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_value)


def balanced_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into slices of similar total size, each at most `limit` excluding its last row."""
    sizes = sizes.to_numpy().astype(np.int64)
    total = sizes.sum() + 1
    slice_ids = (sizes.cumsum() - sizes) * math.ceil(total / limit) // total
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(slice_ids).tolist(), len(sizes)])
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds up to about `max_bytes` of `text`."""
    for batch in batches:
        for rows in balanced_slices(pc.binary_length(batch["text"]), max_bytes):
            yield batch[rows]


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array | np.ndarray, lengths: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    offsets = np.append(0, np.cumsum(np.asarray(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def replace_list_values(
    lists: pa.ListArray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array from `values` with the same list lengths as `lists`."""
    return build_list_array(values, lists.value_lengths())


def sum_lists(lists: pa.ListArray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    prefix_sums = np.append(0, np.cumsum(np.asarray(lists.flatten()), dtype=np.int64))
    offsets = lists.offsets.to_numpy()
    return np.diff(prefix_sums[offsets - offsets[0]])


def gather(values: pa.Array, indices: pa.ListArray) -> pa.ListArray:
    """For each list of indices, return the values at those indices."""
    return replace_list_values(indices, values.take(indices.flatten()))


def gather_and_concat(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list of indices, concatenate the lists at those indices."""
    gathered = lists.take(indices.flatten())
    return build_list_array(
        gathered.flatten(),
        sum_lists(replace_list_values(indices, gathered.value_lengths())),
    )


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return the dictionary of distinct values and the lists encoded as indices into it."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, replace_list_values(lists, encoded.indices)
