"""Count tokens per document without encoding full documents.

A tokenizer splits text into pre-tokens (roughly words) and encodes each independently. Each
distinct pre-token in the corpus is therefore encoded once, and a document's token count is the sum
of frequency times piece count over its pre-tokens. Per-document token IDs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.llm.arrays import (
    dictionary_encode_lists,
    build_list_array,
    gather_and_concat,
    split_text_batches,
)
from sigatlas.llm.subwords import (
    SubwordTokenizer,
    TokenizerFile,
    decode_words,
    chunk_words,
    split_words,
)
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

# Together, these two limits cap the broadcast size at about 40 MB.
MAX_COMMON_PRE_TOKENS = 1_000_000
_MAX_COMMON_PRE_TOKEN_BYTES = 32
_BYTES_PER_SLICE = 16 << 20
_RARE_PRE_TOKENS_SCHEMA = "array<struct<pre_token: string, frequency: long>>"


def _pre_tokenize(
    texts: pa.Array, tokenizer: SubwordTokenizer
) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct pre-tokens, and each text as a list of indices into it."""
    words, word_indices = dictionary_encode_lists(
        split_words(texts, tokenizer.adds_space)
    )
    pre_token_chunks = [
        pa.array(
            list(map(tokenizer.pre_tokens, decode_words(chunk))), pa.list_(pa.string())
        )
        for chunk in chunk_words(words)
    ]
    pre_tokens, indices = dictionary_encode_lists(pa.concat_arrays(pre_token_chunks))
    return pre_tokens, gather_and_concat(indices, word_indices)


def count_pieces(docs: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and token count, `n_pieces`."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        for batch in split_text_batches(batches, _BYTES_PER_SLICE):
            pre_tokens, indices = _pre_tokenize(batch["text"], tokenizer)
            frequencies = np.bincount(indices.flatten().to_numpy())
            yield pa.record_batch({"pre_token": pre_tokens, "frequency": frequencies})

    @F.arrow_udf("int")
    def get_encoded_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_file.load()
        for pre_tokens in batches:
            encoded = (
                tokenizer.encode(decode_words(chunk))
                for chunk in chunk_words(pre_tokens)
            )
            yield pa.concat_arrays([pieces.value_lengths() for pieces in encoded])

    texts = docs.select(to_utf8_bytes("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_pre_tokens, "pre_token string, frequency long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return stage(total_counts.withColumn("n_pieces", get_encoded_lengths("pre_token")))


def _is_common(piece_counts: DataFrame, max_common: int) -> Column:
    """Build a predicate matching at most `max_common` of the most frequent short pre-tokens."""
    frequency_bucket = F.floor(4 * F.log2("frequency"))
    is_short = F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    histogram = dict(
        sorted(
            piece_counts.filter(is_short).groupBy(frequency_bucket).count().collect(),
            reverse=True,
        )
    )
    excluded_buckets = (
        bucket
        for bucket, total in zip(histogram, accumulate(histogram.values()))
        if total > max_common
    )
    return is_short & (frequency_bucket > next(excluded_buckets, -1))


def _sum_common_tokens(
    docs: DataFrame, tokenizer_file: TokenizerFile, common_lookup: DataFrame
) -> DataFrame:
    """For each row, sum `n_tokens` over common pre-tokens and list `rare` pre-token frequencies."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        common_lookup.toArrow().combine_chunks()
    )

    def count_batch_tokens(
        batch: pa.RecordBatch, tokenizer: SubwordTokenizer
    ) -> pa.RecordBatch:
        pre_tokens, indices = _pre_tokenize(batch["text"], tokenizer)
        lookup_indices = pc.index_in(pre_tokens, broadcast_lookup.value["pre_token"])
        n_pieces = (
            broadcast_lookup.value["n_pieces"]
            .take(lookup_indices)
            .fill_null(-1)
            .to_numpy()
        )

        packed_keys = (
            indices.value_parent_indices().to_numpy() << 32
            | indices.flatten().to_numpy()
        )
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        row_ids = packed_keys >> 32
        pre_token_ids = packed_keys.astype(np.int32)
        is_rare = n_pieces[pre_token_ids] < 0
        token_counts = np.bincount(
            row_ids, frequencies * n_pieces[pre_token_ids].clip(0), len(batch)
        ).astype(np.int64)
        rare = pa.StructArray.from_arrays(
            [pre_tokens.take(pre_token_ids[is_rare]), frequencies[is_rare]],
            ["pre_token", "frequency"],
        )
        rare = build_list_array(
            rare, np.bincount(row_ids[is_rare], minlength=len(batch))
        )
        result = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(token_counts)
        )
        return result.append_column("rare", rare)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        return (
            count_batch_tokens(batch, tokenizer)
            for batch in split_text_batches(batches, _BYTES_PER_SLICE)
        )

    text = to_utf8_bytes("text")
    texts = docs.select(
        "doc_id", F.length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, n_bytes long, n_tokens long, rare {_RARE_PRE_TOKENS_SCHEMA}"
    return texts.mapInArrow(count_partition_tokens, schema)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    max_common: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, matching the tokenizer library's count.

    No BOS or EOS token is added, and special token strings follow the library's default handling.
    Null and empty texts have 0 tokens, and texts are never truncated. Duplicate rows and rows with
    a null ID each produce their own output row. Other columns are ignored, and empty input produces
    empty output.

    Up to `max_common` of the most frequent pre-tokens are broadcast and joined during the scan to
    avoid shuffling hot keys. The rest use a shuffle join. `max_common` does not affect the result.
    """
    piece_counts = count_pieces(docs, tokenizer_file)
    is_common = _is_common(piece_counts, max_common)
    common_lookup, rare_lookup = (
        piece_counts.filter(predicate).drop("frequency")
        for predicate in (is_common, ~is_common)
    )
    partial_counts = _sum_common_tokens(docs, tokenizer_file, common_lookup)
    partial_counts = stage(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )

    rare = lookup(
        partial_counts.select("row", F.inline("rare")), rare_lookup, "pre_token"
    )
    rare_counts = rare.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("n_pieces")).alias("rest")
    )
    n_tokens = F.col("n_tokens") + F.coalesce("rest", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
