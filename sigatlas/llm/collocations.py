"""Collocation mining: find strongly associated word sequences, such as names and idioms.

Text is lowercased (A-Z only), split into segments on `.,;:!?` and line breaks, and tokenized on
spaces and tabs. A phrase is a word n-gram within a segment, and is counted per language.

Nearly all phrases in a corpus are rare, so counting takes two passes. The first shuffles only
hashes, into Misra-Gries summaries that retain every frequent phrase. The second counts only the
candidate phrases, by their actual text, so hash collisions cannot affect the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sigatlas.llm import misra_gries
from sigatlas.llm.arrays import (
    build_binary_array,
    bounded_batches,
    bytes_and_offsets,
    split_text_batches,
)
from sigatlas.llm.ngram_counts import extend_hash
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

MAX_WORDS = 3
MIN_COUNT = 10
TOP_K_PER_LANGUAGE = 2000
# Drop a phrase if a longer one accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 50
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
TEXT_BYTES_PER_PARTITION = 16 << 20

_BYTES_PER_BATCH = 3 << 20
# Tokenizing into words and phrases takes many times the memory of the raw text.
_BYTES_PER_SLICE = 2 << 20
_TOP_K_FAN_IN = 16
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "." * len(_PHRASE_DELIMITERS)).encode(),
)


def _hash_dictionary_array(encoded: pa.DictionaryArray) -> np.ndarray:
    values = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    value_hashes = np.fromiter(map(xxh64_intdigest, values), np.uint64, len(values))
    return value_hashes[encoded.indices.to_numpy()]


class _WordBatch:
    """A tokenized batch of texts: all words in order, each with its segment and language."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = bytes_and_offsets(batch["text"])
        normalized = build_binary_array(
            data.tobytes().translate(_NORMALIZATION_TABLE), offsets
        ).view(pa.string())
        segments = pc.split_pattern(normalized, ".")
        tokens = pc.ascii_split_whitespace(segments.flatten())
        is_word = pc.not_equal(tokens.flatten(), "")
        self._words = tokens.flatten().filter(is_word).dictionary_encode()
        self._pieces = tokens.value_parent_indices().filter(is_word).to_numpy()
        text_indices = segments.value_parent_indices().take(self._pieces)
        self._langs = batch["lang"].dictionary_encode().take(text_indices)

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and hashes of the phrases of each length, from one word up."""
        word_hashes = _hash_dictionary_array(self._words)
        hashes = _hash_dictionary_array(self._langs)
        for offset in range(min(max_words, len(word_hashes))):
            hashes = extend_hash(
                hashes[: len(word_hashes) - offset], word_hashes[offset:]
            )
            starts = np.flatnonzero(
                self._pieces[: len(hashes)] == self._pieces[offset:]
            )
            yield starts, hashes[starts]

    def counts(self, starts: np.ndarray, n_words: int) -> pa.Table:
        """Return the exact `count` per `lang` and `phrase` for the phrases at `starts`."""
        word_ids = {
            str(offset): self._words.indices.take(starts + offset)
            for offset in range(n_words)
        }
        keys = pa.table({"lang": self._langs.indices.take(starts), **word_ids})
        counted = keys.group_by(keys.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self._words.dictionary.take(counted[offset]) for offset in word_ids]
        phrases = pc.binary_join_element_wise(
            *words or [pa.repeat("", len(counted))], " "
        )
        langs = self._langs.dictionary.take(counted["lang"])
        return pa.table(
            {"lang": langs, "phrase": phrases, "count": counted["count_all"]}
        )

    def totals(self) -> pa.Table:
        """Return the total word count per language, stored as the count of the empty phrase."""
        return self.counts(np.arange(len(self._words)), n_words=0)


def count_frequent_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    text_bytes_per_partition: int = TEXT_BYTES_PER_PARTITION,
    max_bloom_filter_bytes: int = misra_gries.MAX_BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return the exact `count` per `lang` and `phrase` of 1 to `max_words` words that occurs at
    least `min_count` times, including overlaps. The empty phrase holds each language's word count.

    A null language becomes `und`. Null and empty texts have no words, long texts are not truncated,
    duplicate rows are all counted, and empty input gives empty output. Only `lang` and `text` are
    read. The two byte limits bound task memory and broadcast size without affecting the result.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("max_words and min_count must be positive")
    sc = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), to_utf8_bytes("text").alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / text_bytes_per_partition), sc.defaultParallelism
    )
    n_partitions = min(n_partitions, misra_gries.MAX_PARTS)

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_text_batches(batches, _BYTES_PER_SLICE)
        hash_stream = (
            hashes
            for batch in slices
            for _, hashes in _WordBatch(batch).phrases(max_words)
        )
        return misra_gries.count_hash_stream(hash_stream, n_partitions)

    hash_counts = texts.mapInArrow(count_hashes, misra_gries.PARTIAL_COUNTS_SCHEMA)
    with bounded_batches(docs.sparkSession, _BYTES_PER_BATCH):
        candidate_keys = stage(misra_gries.find_candidate_keys(hash_counts, min_count))
    bloom_filter = sc.broadcast(
        misra_gries.PartitionedBloomFilter.collect(
            candidate_keys, n_partitions, max_bloom_filter_bytes
        )
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_WordBatch, split_text_batches(batches, _BYTES_PER_SLICE)):
            yield from words.totals().to_batches()
            for n_words, (starts, hashes) in enumerate(
                words.phrases(max_words), start=1
            ):
                yield from words.counts(
                    starts[bloom_filter.value.passes(hashes)], n_words
                ).to_batches()

    partial_counts = texts.mapInArrow(
        count_candidates, "lang string, phrase string, count long"
    )
    phrase_counts = partial_counts.groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")
    )
    with bounded_batches(docs.sparkSession, _BYTES_PER_BATCH):
        return stage(phrase_counts.filter(F.col("count") >= min_count))


def _join_word_slice(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _as_decimal(name: str) -> Column:
    """Cast a count to decimal, since products of counts can overflow 64 bits."""
    return F.col(name).cast("decimal(19)")


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each candidate's lowest split `score`, with the left and right counts `l` and `r`."""
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    k = F.col("k")
    sides = F.array(_join_word_slice(1, k), _join_word_slice(k + 1, F.size("words")))
    parts = splits.select(
        "lang", "phrase", "a", "k", F.posexplode(sides).alias("side", "part")
    )
    part_counts = lookup(
        parts, phrases.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    split_counts = part_counts.groupBy("lang", "phrase", "a", "k").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
            for side, name in enumerate("lr")
        )
    )
    score = F.call_function(
        "div",
        _as_decimal("a") * _as_decimal("a") * SCORE_SCALE,
        _as_decimal("l") * _as_decimal("r"),
    )
    weakest_split = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return split_counts.groupBy("lang", "phrase", "a").agg(
        *(weakest_split[name].alias(name) for name in ("l", "r", "score"))
    )


def _get_max_enclosing_counts(candidates: DataFrame) -> DataFrame:
    """Return, for each multi-word `phrase`, the maximum count of longer candidates containing it."""
    n_words, length = F.size("words"), F.col("length")
    return (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("lang", _join_word_slice(F.col("first"), length).alias("phrase"))
        .agg(F.max("a").alias("enclosing"))
    )


def score_collocations(
    phrases: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score the multi-word phrases from `count_frequent_phrases`, returning each one's count `a`,
    its language's word count `n`, and the `l`, `r` and `score` of its lowest-scoring split.

    A split into parts with counts `l` and `r` scores `SCORE_SCALE * a * a / (l * r)`, rounded down;
    ties go to the first split. A phrase is dropped if a longer frequent phrase contains it and has
    at least `subsumption_percent` of its count, even if the longer phrase is also dropped.
    """
    candidates = phrases.filter(F.col("phrase").contains(" ")).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    scored = _find_weakest_splits(candidates, phrases)
    with_enclosing = scored.join(
        _get_max_enclosing_counts(candidates), ["lang", "phrase"], "left"
    )
    not_subsumed = (
        _as_decimal("enclosing") * 100 < _as_decimal("a") * subsumption_percent
    )
    collocations = with_enclosing.filter(F.col("enclosing").isNull() | not_subsumed)
    totals = stage(
        phrases.filter(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    )
    return lookup(collocations, totals, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def select_top_collocations(
    scored: DataFrame, top_k: int = TOP_K_PER_LANGUAGE
) -> DataFrame:
    """Return the `top_k` phrases per language with their `rank` by score, count, then phrase text.

    The data may be skewed towards one language, so the top k are first selected within salted
    buckets and then merged over successive rounds.
    """
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc("score"), F.desc("a"), "phrase"

    def select_top_k(df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", *salt).orderBy(*order))
        return df.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top_k)

    while n_buckets > 1:
        scored = select_top_k(
            scored, F.pmod(F.xxhash64("phrase", F.lit(n_buckets)), F.lit(n_buckets))
        )
        n_buckets = math.ceil(n_buckets / _TOP_K_FAN_IN)
    return select_top_k(scored).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
