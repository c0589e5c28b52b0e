"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Alignment is needed for distillation between models with different vocabularies. Token boundaries
shared by A and B split both sequences into *groups* that cover the same bytes. Two tokens that end
at the same byte offset form a *link*. Link counts over a corpus relate the two vocabularies.

Both tokenizers split on word boundaries, so a task aligns each distinct word once and concatenates
the results. No texts or tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.llm.arrays import (
    dictionary_encode_lists,
    balanced_slices,
    gather,
    build_list_array,
    gather_and_concat,
    sum_lists,
    split_text_batches,
    replace_list_values,
)
from sigatlas.llm.rows import unpack_rows
from sigatlas.llm.subwords import TokenizerFile, decode_words, chunk_words, split_words
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.sources.staging import stage

OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "groups": "array<struct<a: array<int>, b: array<int>>>",
    "notation": "string",
    "links": "array<long>",
}
# A link packs A's token id into the high bits and B's token id into this many low bits.
ID_BITS = 32
_BYTES_PER_SLICE = 16 << 20
_WORDS_PER_OUTPUT_BATCH = 1 << 17


def find_common_boundaries(
    a_ends: Sequence[int], b_ends: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the indices that split A and B into groups, given their tokens' end byte offsets."""
    a_index = dict(zip(a_ends, count(1)))
    b_index = dict(zip(b_ends, count(1)))
    common_ends = sorted(a_index.keys() & b_index.keys())
    return [0, *map(a_index.get, common_ends)], [0, *map(b_index.get, common_ends)]


def _mask_lists(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    """Replace each list with an empty one where `keep_mask` is false."""
    return build_list_array(
        lists.filter(keep_mask).flatten(), lists.value_lengths().to_numpy() * keep_mask
    )


def _join_as_strings(lists: pa.ListArray, separator: str) -> pa.Array:
    return pc.binary_join(lists.cast(pa.list_(pa.string())), separator)


class _Aligner:
    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self._tokenizers = [file.load(specials_as_text=True) for file in (a, b)]
        self._bytes = [tokenizer.token_bytes() for tokenizer in self._tokenizers]

    def align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Compute the `OUTPUT_TYPES` columns for each word.

        A word that fails to round-trip through a tokenizer is flagged `is_lossy` and has no tokens.
        """
        word_strings = decode_words(words)
        encoded = [tokenizer.encode(word_strings) for tokenizer in self._tokenizers]
        round_tripped = (
            pc.binary_join(gather(*side), b"") for side in zip(self._bytes, encoded)
        )
        is_lossy = np.logical_or(
            *(pc.not_equal(decoded, words) for decoded in round_tripped)
        )
        a, b = token_ids = [_mask_lists(ids, ~is_lossy) for ids in encoded]

        # Align all words as one sequence, since every word boundary is a shared token boundary.
        tokens = (
            vocab.take(ids.flatten()) for vocab, ids in zip(self._bytes, token_ids)
        )
        boundaries = find_common_boundaries(
            *(pc.binary_length(seq).to_numpy().cumsum().tolist() for seq in tokens)
        )
        a_offsets, b_offsets = (np.array(indices, np.int32) for indices in boundaries)
        a_groups = pa.ListArray.from_arrays(a_offsets, a.flatten())
        b_groups = pa.ListArray.from_arrays(b_offsets, b.flatten())
        n_groups = np.diff(np.searchsorted(a_offsets, a.offsets))
        groups = build_list_array(
            pa.StructArray.from_arrays([a_groups, b_groups], "ab"), n_groups
        )

        # Tokens are never empty, so only the last A and B tokens of a group share an end offset.
        a_last = a.flatten().to_numpy()[a_offsets[1:] - 1].astype(np.int64)
        links = a_last << ID_BITS | b.flatten().to_numpy()[b_offsets[1:] - 1]
        notation = pc.binary_join_element_wise(
            _join_as_strings(a_groups, ","), _join_as_strings(b_groups, ","), "|"
        )
        return pa.record_batch(
            {
                "is_lossy": is_lossy,
                "n_a": a.value_lengths(),
                "n_b": b.value_lengths(),
                "n_groups": n_groups,
                "groups": groups,
                "notation": _join_as_strings(
                    replace_list_values(groups, notation), ";"
                ),
                "links": replace_list_values(groups, links),
            }
        )

    def align_texts(
        self, batch: pa.RecordBatch, outputs: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        words, word_indices = dictionary_encode_lists(
            split_words(batch["text"], leading_space=True)
        )
        aligned = pa.concat_batches(
            self.align_words(chunk).select(["is_lossy", *outputs])
            for chunk in chunk_words(words)
        )

        def aggregate_by_text(
            column: pa.Array, indices: pa.ListArray
        ) -> pa.Array | np.ndarray:
            if pa.types.is_list(column.type):
                return gather_and_concat(column, indices)
            if pa.types.is_string(column.type):
                return _join_as_strings(gather(column, indices), ";")
            return sum_lists(gather(column, indices))

        for rows in balanced_slices(
            word_indices.value_lengths(), _WORDS_PER_OUTPUT_BATCH
        ):
            valid_indices = _mask_lists(
                word_indices[rows],
                aggregate_by_text(aligned["is_lossy"], word_indices[rows]) == 0,
            )
            columns = {
                name: aggregate_by_text(aligned[name], valid_indices)
                for name in outputs
            }
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], **columns})


def align_tokens(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Align each text, prefixed with a space, and return its `doc_id` and the requested `outputs`.

    `groups` holds the token ids of A and B, and `notation` formats them as `a1,a2|b1;a3|b2,b3`.
    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or
    if either tokenizer fails to round-trip it byte for byte. Texts are never truncated. Duplicate
    rows and rows with a null id each get their own result, other columns are ignored, and empty
    input produces empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in split_text_batches(batches, _BYTES_PER_SLICE):
            aligner = aligner or _Aligner(a, b)
            yield from aligner.align_texts(batch, outputs)

    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    fields = [texts.dtypes[0], *((name, OUTPUT_TYPES[name]) for name in outputs)]
    return texts.mapInArrow(align_batches, ", ".join(map(" ".join, fields)))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each `link` with its token ids `a` and `b`, its corpus `count`, and an `is_best` flag
    marking the most frequent link for each B id, including ties.

    When two tokens end at the same offset, one is a suffix of the other. The result is therefore
    bounded by about one row per byte of the vocabularies, regardless of corpus size.
    """
    link = F.col("link")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    return counts.select(
        "link",
        F.shiftright(link, ID_BITS).cast("int").alias("a"),
        (link % (1 << ID_BITS)).cast("int").alias("b"),
        "count",
    ).withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's `links` with `n_links`, `n_best` and `count_sum`.

    These are the number of links, how many of them are the most frequent for their B id across all
    rows, and the sum of their corpus counts. All three are 0 for a row without links.
    """
    passthrough = F.struct(
        *(F.col(f"`{name}`") for name in aligned.columns if name != "links")
    )
    row_id = F.monotonically_increasing_id().alias("number")
    with_ids = stage(aligned.select(passthrough.alias("row"), "links", row_id))
    link_counts = stage(count_links(with_ids))
    links = with_ids.select("number", F.explode("links").alias("link"))
    agg_exprs = {
        "n_links": F.count("*"),
        "n_best": F.count_if("is_best"),
        "count_sum": F.sum("count"),
    }
    links_by_row = links.join(F.broadcast(link_counts), "link").groupBy("number")
    totals = links_by_row.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    scored = with_ids.join(totals, "number", "left")
    return unpack_rows(
        scored, **{name: F.coalesce(name, F.lit(0)) for name in agg_exprs}
    )
