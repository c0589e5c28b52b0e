"""Batch documents by length, using bucket boundaries that minimize padding.

Every sequence is padded to the length of its bucket. The boundaries come from dynamic programming
over the length histogram, and each bucket is then split into batches of as many sequences as fit
the token budget. Only lengths are shuffled, unless the tokens are requested.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sigatlas.llm.rows import unpack_rows
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.llm.tokenizer import Tokenizer
from sigatlas.sources.staging import stage

MAX_LENGTH = 2048
N_BUCKETS = 16
TOKEN_BUDGET = 65_536
_N_SHUFFLE_KEYS = 1 << 40
_TOKENS_IN_MEMORY = 1 << 18


def split_into_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    with_tokens: bool = False,
) -> DataFrame:
    """Tokenize each document and split it into sequences with `doc_id`, `piece`, `token_start`,
    `n_tokens` and, optionally, `tokens`.

    Nothing is truncated. Every text ends with an end token, so a null or empty text yields a
    sequence of length 1. Duplicate rows yield duplicate sequences, null ids are preserved, other
    columns are ignored, and empty input yields empty output.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    fields = dict.fromkeys(("piece", "token_start", "n_tokens"), pa.int32())
    if with_tokens:
        fields["tokens"] = pa.list_(pa.int32())
    schema = pa.schema([to_arrow_schema(texts.schema).field("doc_id"), *fields.items()])

    def iter_sequences(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            tokens = tokenizer.encode(text.as_py().decode(errors="replace"))
            for sequence_index, start in enumerate(range(0, len(tokens), max_length)):
                sequence = tokens[start : start + max_length]
                yield (doc_id, sequence_index, start, len(sequence), sequence)[
                    : len(schema)
                ]

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_sequences, batches))
        while batch_rows := list(
            islice(rows, math.ceil(_TOKENS_IN_MEMORY / max_length))
        ):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)

    return texts.mapInArrow(split_documents, from_arrow_schema(schema))


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` padded lengths that minimize the total padded token count."""
    lengths = sorted(histogram)
    prefix_sums = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[end]: minimum padded tokens for the `end` shortest lengths, using the buckets so far.
    cost = prefix_sums * np.array([0, *lengths])
    backpointers = [np.zeros_like(cost)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        starts = np.zeros_like(cost)
        # Divide and conquer: the last bucket's optimal start is non-decreasing in its end.
        search_stack = [(1, len(lengths), 0, len(lengths))]
        while search_stack:
            low, high, min_start, max_start = search_stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                totals = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                next_cost[end], starts[end] = totals.min(), min_start + totals.argmin()
                search_stack.append((low, end - 1, min_start, starts[end]))
                search_stack.append((end + 1, high, starts[end], max_start))
        cost = next_cost
        backpointers.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.insert(0, lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries


def _array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _assign_range_partitions(df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Add a partition id (`lane`) ordered by `bucket` and `lot`; list each id, bucket and size.

    Duplicate rows share a shuffle key (`lot`). A hot key with more than one task's share of the
    rows is spread over dedicated partitions by `salt`. There are always fewer hot keys than tasks.
    """

    def assign_and_count(partition_id: Column) -> tuple[DataFrame, list[Row]]:
        partitioned_df = df.withColumn("lane", partition_id.cast("int"))
        return partitioned_df, sorted(
            partitioned_df.groupBy("lane", "bucket").count().collect()
        )

    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base_partition_id = F.col("bucket") * n_tasks + F.floor(
        F.col("lot") / _N_SHUFFLE_KEYS * n_tasks
    )
    partitioned_df, partitions = assign_and_count(base_partition_id)
    rows_per_task = math.ceil(
        sum(partition["count"] for partition in partitions) / n_tasks
    )
    if all(partition["count"] <= 2 * rows_per_task for partition in partitions):
        return partitioned_df, partitions

    sort_key = F.col("bucket") * _N_SHUFFLE_KEYS + F.col("lot")
    hot_key_counts = dict(
        df.groupBy(sort_key).count().where(F.col("count") > rows_per_task).collect()
    )

    def get_partition_offset(hot_key: Column, n_salts: Column) -> Column:
        salt_offset = F.pmod(F.col("salt"), n_salts) + 1
        return (
            F.when(hot_key < sort_key, n_salts + 1)
            .when(hot_key == sort_key, salt_offset)
            .otherwise(0)
        )

    salt_counts = [math.ceil(size / rows_per_task) for size in hot_key_counts.values()]
    offsets = F.zip_with(
        _array_literal(list(hot_key_counts)),
        _array_literal(salt_counts),
        get_partition_offset,
    )
    return assign_and_count(
        F.aggregate(offsets, base_partition_id, lambda acc, offset: acc + offset)
    )


def assign_batches(
    sequences: DataFrame, n_buckets: int = N_BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Add `bucket`, `padded_length`, `padding`, `batch_id` and `slot` (the position within the
    batch) to the output of `split_into_sequences`.

    A batch has at most `token_budget` tokens including padding, and only a bucket's last batch can
    be partial. Sequences are assigned in hash order, so batches are mixed but deterministic. Each
    bucket is ranked across many partitions in parallel, so skewed buckets and heavily duplicated
    rows are safe. Other columns pass through, unless an added column has the same name.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be positive")
    sequences = stage(sequences)
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    if boundaries and boundaries[-1] > token_budget:
        raise ValueError(
            f"a sequence of {boundaries[-1]} tokens exceeds the token budget"
        )

    # A row's position in the staged files is stable across jobs and retries.
    file_metadata = sequences.metadataColumn("_metadata")
    keyed_df = sequences.select(
        F.struct("*").alias("row"),
        "doc_id",
        "piece",
        "n_tokens",
        F.size(
            F.filter(
                _array_literal(boundaries),
                lambda boundary: boundary < F.col("n_tokens"),
            )
        ).alias("bucket"),
        F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(_N_SHUFFLE_KEYS)).alias(
            "lot"
        ),
        F.xxhash64(file_metadata["file_name"], file_metadata["row_index"]).alias(
            "salt"
        ),
    )
    partitioned_df, partitions = _assign_range_partitions(keyed_df)

    rank_offsets, bucket_sizes = [], Counter()
    for partition_id, bucket_id, size in partitions:
        rank_offsets += [bucket_sizes[bucket_id]] * (
            partition_id + 1 - len(rank_offsets)
        )
        bucket_sizes[bucket_id] += size
    batch_sizes = [token_budget // length for length in boundaries]
    n_batches = (
        math.ceil(bucket_sizes[bucket_id] / capacity)
        for bucket_id, capacity in enumerate(batch_sizes)
    )
    batch_offsets = list(accumulate(n_batches, initial=0))

    bucket = F.col("bucket")
    partition_window = Window.partitionBy("lane").orderBy(
        "lot", "doc_id", "piece", "n_tokens"
    )
    ranked_df = partitioned_df.withColumn(
        "rank",
        _array_literal(rank_offsets)[F.col("lane")]
        + F.row_number().over(partition_window)
        - 1,
    )
    rank = F.col("rank")
    batch_size = _array_literal(batch_sizes)[bucket]
    padded_length = _array_literal(boundaries)[bucket].cast("int")
    batch_columns = {
        "bucket": bucket,
        "padded_length": padded_length,
        "padding": padded_length - F.col("n_tokens"),
        "batch_id": _array_literal(batch_offsets)[bucket] + F.floor(rank / batch_size),
        "slot": (rank % batch_size).cast("int"),
    }
    return unpack_rows(ranked_df, **batch_columns)


def build_padded_batches(assigned_df: DataFrame, pad_id: int) -> DataFrame:
    """Pad `tokens` and return one row per `batch_id` with `doc_ids`, `lengths` and `input_ids`."""
    padded = F.concat("tokens", F.array_repeat(F.lit(pad_id), F.col("padding"))).alias(
        "padded"
    )
    sequences = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded))
    )
    return assigned_df.groupBy("batch_id").agg(
        sequences["doc_id"].alias("doc_ids"),
        sequences["n_tokens"].alias("lengths"),
        sequences["padded"].alias("input_ids"),
    )
