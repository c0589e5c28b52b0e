"""Benchmark decontamination of training texts using only built-in Spark functions.

The hashes of all benchmark windows (word n-grams) are broadcast, and each document's windows are
probed against them during the scan. At each word, only the widths of benchmark windows starting
with that word are tried, so short items of many different lengths stay cheap. The scan emits only
hash matches, which are then verified word for word, so collisions cannot cause false positives.

Text is normalized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. Null text
has no words. An item shorter than the window size yields one window, and an item without words
yields none. Duplicate items count once; an item with a null ID matches words but is not listed.
Each document row is evaluated on its own full text, even if its ID is null or duplicated. Other
columns pass through unchanged, regardless of name. An empty benchmark matches nothing, and an empty
corpus gives empty output.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.llm.rows import (
    left_join_packed,
    document_key,
    unpack_rows,
    anti_join_by_key,
)
from sigatlas.llm.text import (
    ascii_lower,
    gaps_between,
    null_to_empty,
    replace_spans,
    unpack_with_text,
)
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# About 130 MB as a hash table; the first-word table never has more rows. Larger benchmarks are
# split into blocks of this size, with one scan per block.
MAX_BROADCAST_WINDOWS = 4_000_000
# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text_col)), F.lit(_WORD_PATTERN), 0
    )


def _explode_window_starts(texts: DataFrame) -> DataFrame:
    """Explode `words`, adding each word's position as `start` and its hash as `opener`."""
    # An outer explode keeps the optimizer from copying the tokenizer into a filter below it.
    starts = texts.select("*", F.posexplode_outer("words").alias("start", "opener"))
    return starts.withColumn("opener", F.xxhash64("opener"))


def _build_windows(starts: DataFrame) -> DataFrame:
    """Keep rows where a full window of `width` words fits at `start`, and add its `hash`."""
    is_full_window = F.col("start") + F.col("width") <= F.size("words")
    return starts.filter(is_full_window).withColumn("hash", _window_hash())


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _window_hash() -> Column:
    return F.xxhash64(_window_words())


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `window` per `item_id`, with its `width` in words, its `hash`, and the
    hash of its first word as `opener`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words("text").alias("words")
    )
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    )
    window = F.array_join(_window_words(), " ").alias("window")
    return (
        _build_windows(_explode_window_starts(with_width))
        .select("item_id", "width", window, "hash", "opener")
        .distinct()
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return the `key` and `n_words` of each document that overlaps the benchmark, with the matched
    `spans`, the number of words they cover (`n_hit`), and the sorted matching `items`.
    """
    windows = stage(build_benchmark_windows(benchmark, window_words))
    starts = _explode_window_starts(
        docs.select(document_key(), _words("text").alias("words"))
    )
    window = F.array_join(_window_words(), " ").alias("window")
    span = F.struct("start", (F.col("start") + F.col("width")).alias("end")).alias(
        "span"
    )
    n_blocks = max(1, math.ceil(windows.count() / max_broadcast_windows))

    def scan_block(block: int) -> DataFrame:
        block_windows = windows.filter(F.pmod("hash", F.lit(n_blocks)) == block)
        widths = block_windows.select("opener", "width").distinct()
        hashes = block_windows.select("hash").distinct()
        probes = _build_windows(starts.join(F.broadcast(widths), "opener"))
        hits = probes.join(F.broadcast(hashes), "hash", "left_semi")
        hit_windows = hits.select(
            "key", F.size("words").cast("long").alias("n_words"), window, span
        )
        by_window = hit_windows.groupBy("key", "n_words", "window")
        return stage(by_window.agg(F.collect_set("span").alias("spans")))

    candidates = reduce(DataFrame.union, map(scan_block, range(n_blocks)))
    items_by_window = stage(
        windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )
    verified = lookup(candidates, items_by_window, "window").groupBy("key", "n_words")
    merged = verified.agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    gaps = gaps_between(F.col("spans"), F.col("n_words"))
    n_hit = F.aggregate(
        gaps, F.col("n_words"), lambda acc, gap: acc - gap["end"] + gap["start"]
    )
    return stage(merged.withColumn("n_hit", n_hit))


def _is_contaminated(threshold_percent: int) -> Column:
    return F.coalesce(
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words"), F.lit(False)
    )


def measure_contamination(
    docs: DataFrame,
    overlaps: DataFrame,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matching `items` and a `contaminated` flag per row.
    A row is contaminated if it has matches covering at least `threshold_percent` of its words.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_lengths = docs.select(document_key(), word_count.alias("n_words"))
    metrics = unpack_rows(
        left_join_packed(stage(doc_lengths), F.col("key"), overlaps),
        doc_id=F.col("key.doc_id"),
        n_hit=F.coalesce("n_hit", F.lit(0)),
        items=F.coalesce("items", F.array()),
        contaminated=_is_contaminated(threshold_percent),
    )
    return metrics.select("doc_id", "n_words", "n_hit", "items", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop contaminated rows, leaving the rest unchanged."""
    contaminated_keys = stage(
        overlaps.filter(_is_contaminated(threshold_percent)).select("key")
    )
    return anti_join_by_key(docs, document_key(), contaminated_keys)


def remove_overlaps(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from the text, keeping all rows."""
    text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    tokenized = left_join_packed(
        docs, document_key(), overlaps.select("key", "spans")
    ).withColumn(
        "pieces",
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    return unpack_with_text(
        tokenized,
        F.concat(
            leading_separators, replace_spans(F.col("pieces"), F.col("spans"), "")
        ),
    )
