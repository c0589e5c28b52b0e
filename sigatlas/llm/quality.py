"""Quality filtering with a decision list learned from labelled text statistics.

Words are split on ASCII whitespace and lines on line feeds. A null text has no words, so it fails
like an empty one. Each row is evaluated independently on its full text, regardless of its id, and
duplicate rows get the same result. Empty input yields empty output. Other columns pass through
unless an output column has the same name. Applying the rules requires no shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.llm.decision_list import DecisionList, learn_decision_list
from sigatlas.llm.labelled import draw, get_valid_labels
from sigatlas.llm.rows import unpack_rows
from sigatlas.llm.text import to_utf8_bytes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Lexical diversity is measured in windows of this many words to avoid penalizing long texts.
LEXICAL_DIVERSITY_WINDOW = 100
# Characters typical of markup, tables and spam rather than prose.
SYMBOLS = "#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_varied_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


# Features available to rules besides the word count, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "word_variety": ("n_varied_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams of `REPEAT_WINDOW` words."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(b - a, REPEAT_WINDOW) for a, b in zip(starts, starts[1:])
    )


def _compute_text_counts(text: bytes) -> TextCounts:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = (
        words[i : i + LEXICAL_DIVERSITY_WINDOW]
        for i in range(0, len(words), LEXICAL_DIVERSITY_WINDOW)
    )
    return TextCounts(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(string.whitespace.encode() + _UTF8_CONTINUATIONS),
        n_symbols=count_bytes(SYMBOLS.encode()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_varied_words=sum(len(set(window)) for window in windows),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_punctuation=count_bytes(string.punctuation.encode()),
    )


def text_counts(text: Column | str) -> Column:
    """Compute text statistics as a struct column with the fields of `TextCounts`."""
    struct_type = pa.struct([(name, pa.int64()) for name in TextCounts._fields])

    @F.arrow_udf(", ".join(f"{name} long" for name in TextCounts._fields))
    def compute_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(_compute_text_counts(value.as_py())) for value in texts], struct_type
        )

    return compute_counts_udf(to_utf8_bytes(text))


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"]}


def _fails_base_checks(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> DecisionList:
    """Learn rules that reject documents similar to those whose `quality` is 0 in `labels`.

    The rules are fitted on the statistics of at most `max_rows` labelled documents, excluding those
    that fail the base length and repetition checks. Null and conflicting labels are ignored. If
    fewer than two classes remain, the decision list is empty and rejects nothing.
    """
    sampled_labels = draw(get_valid_labels(docs, labels, "quality"), max_rows)
    counts = F.col("counts")
    features = _build_features(counts)
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("lot", "label", text_counts("text").alias("counts"))
        .groupBy("lot", "label")
        .agg(F.min(counts).alias("counts"))
        .where(~_fails_base_checks(counts))
        .select(
            "lot", "label", *(value.alias(name) for name, value in features.items())
        )
    )
    training_pdf = (
        training_df.toArrow()
        .to_pandas()
        .sort_values(["lot", "label"], ignore_index=True)
    )
    return learn_decision_list(training_pdf[list(features)], ~training_pdf["label"])


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `TextCounts` fields, `base_failed`, `kept` and `rejected_by` (first matching rule).

    Regardless of the rules, a text fails the base checks if it has fewer than `MIN_WORDS` words or
    more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams.
    """
    counts = F.col("counts")
    rejected_by = rules.first_match(_build_features(counts))
    return unpack_rows(
        docs.select(F.struct("*").alias("row"), text_counts("text").alias("counts")),
        **{name: counts[name] for name in TextCounts._fields},
        base_failed=_fails_base_checks(counts),
        kept=~_fails_base_checks(counts) & rejected_by.isNull(),
        rejected_by=rejected_by,
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their original columns."""
    evaluated_df = judge_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
    return unpack_rows(evaluated_df.where("kept"))
