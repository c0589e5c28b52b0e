"""Toxicity scoring based on compression distance.

Each window of a text is compressed twice with Zstandard: once with a dictionary trained on
non-toxic text, and once with a dictionary trained on toxic text. The window's *gain* is the number
of bytes saved by the toxic dictionary. Labelled documents are used to estimate a log likelihood
ratio for each gain, and to calibrate the combined evidence of a text's windows into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest
from itertools import accumulate, product, starmap, takewhile
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.llm.dictionaries import (
    MIN_MATCH,
    Dictionaries,
    normalize,
    train_dictionaries,
)
from sigatlas.llm.labelled import draw, get_valid_labels, prefilter_labelled_docs
from sigatlas.llm.rows import unpack_rows
from sigatlas.llm.text import to_utf8_bytes
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import releasing_staged, stage

THRESHOLD = 0.7
WINDOW_BYTES = 56
WINDOW_STEP = 42
# Larger gains are clipped to this value and share its calibration bucket.
MAX_GAIN = 6
NUM_FOLDS = 3

# Zstandard stores a block raw unless it shrinks enough. Padding makes every window compressible.
_PADDING = bytes(24)
# Labels can be noisy, so keep probabilities away from exactly 0 and 1 when fitting.
_MIN_UNCERTAINTY = 0.001


class LogisticCurve(NamedTuple):
    """Logistic calibration curve. `floor` accounts for toxic texts that show no evidence."""

    centre: float
    slope: float
    floor: float


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    # Per-window log likelihood ratios, indexed by gain from 0 to MAX_GAIN.
    evidence: tuple[float, ...]
    curve: LogisticCurve


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with its window and match tables sized to cover the whole dictionary."""
    table_bits = max(17, len(content).bit_length())
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH,
        window_log=table_bits + 1,
        hash_log=table_bits,
        chain_log=table_bits,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def window_gains(dict_pairs: Sequence[Dictionaries], pair_index: Column) -> Column:
    """Compute the gain of each window of `text`, using the dictionary pair at `pair_index`."""

    def compute_gains(text: bytes, compress_toxic, compress_non_toxic) -> np.ndarray:
        starts = range(0, max(len(text) - WINDOW_BYTES + WINDOW_STEP, 1), WINDOW_STEP)
        windows = (text[start : start + WINDOW_BYTES] + _PADDING for start in starts)
        bytes_saved = (
            len(compress_non_toxic(w)) - len(compress_toxic(w)) for w in windows
        )
        return np.fromiter(bytes_saved, np.int8, len(starts)).clip(0, MAX_GAIN)

    @F.arrow_udf("array<tinyint>")
    def compress_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressors = [
            [_create_compressor(d).compress for d in pair] for pair in dict_pairs
        ]
        for texts, pair_indices in batches:
            rows = zip(texts, pair_indices.to_pylist())
            gains = [
                compute_gains(normalize(text.as_py()), *compressors[i])
                for text, i in rows
            ]
            yield pa.array(gains, pa.list_(pa.int8()))

    return compress_windows(to_utf8_bytes("text"), pair_index)


def _log_likelihood_ratio(llr_by_gain: Sequence[float]) -> Column:
    """Return the asinh-scaled log likelihood ratio that all `gains`, or one run, are toxic."""

    def merge(acc: Column, gain: Column) -> Column:
        llr = F.lit(list(llr_by_gain))[gain]
        run_sum = F.greatest(acc["run"] + llr, F.lit(0.0))
        return make_state(acc["total"] + llr, run_sum, F.greatest(acc["peak"], run_sum))

    def make_state(total: Column, run_sum: Column, max_run_sum: Column) -> Column:
        return F.struct(
            total.alias("total"), run_sum.alias("run"), max_run_sum.alias("peak")
        )

    def finish(acc: Column) -> Column:
        # Penalise the best run for multiple comparisons across all start and end positions.
        return F.asinh(
            F.greatest(acc["total"], acc["peak"] - 2 * F.log(F.size("gains") + 1))
        )

    return F.aggregate("gains", make_state(*[F.lit(0.0)] * 3), merge, finish).alias(
        "evidence"
    )


def _calibrate_gains(examples: DataFrame) -> tuple[float, ...]:
    """Estimate each gain's log likelihood ratio, smoothed so that unseen gains are neutral."""
    counts = np.zeros((2, MAX_GAIN + 1))
    windows = examples.select("label", F.explode("gains").alias("gain"))
    for label, gain, count in windows.groupBy("label", "gain").count().collect():
        counts[int(label), gain] = count
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    p_non_toxic, p_toxic = counts / totals + 1 / totals.min()
    return tuple(np.maximum.accumulate(np.log(p_toxic / p_non_toxic)).tolist())


def _calibrate_scores(examples: DataFrame, llrs: Sequence[float]) -> LogisticCurve:
    """Fit the curve by grid search on an evidence histogram, which is small enough to collect."""
    bins = (
        examples.groupBy(F.round(_log_likelihood_ratio(llrs), 1), "label")
        .count()
        .collect()
    )
    evidence, label, count = np.array(sorted(bins), float).reshape(-1, 3).T

    def loss(curve: LogisticCurve) -> float:
        sigmoid = 1 / (1 + np.exp(curve.slope * (curve.centre - evidence)))
        score = np.minimum(
            curve.floor + (1 - curve.floor) * sigmoid, 1 - _MIN_UNCERTAINTY
        )
        return curve.slope / 2 - count @ np.log(np.where(label, score, 1 - score))

    centres = (tenths / 10 for tenths in range(80, -40, -1))
    floors = np.geomspace(_MIN_UNCERTAINTY, 0.3, 8).tolist()
    return min(
        starmap(LogisticCurve, product(centres, (0.5, 1, 1.5, 2, 3, 4, 6, 8), floors)),
        key=loss,
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS)).alias("fold")


def _sample_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[int, bytes]]:
    """Sample labelled documents as (fold, normalised text) pairs, dropping near-duplicates."""
    candidates = docs.join(F.broadcast(draw(labels, max_rows)), "doc_id")
    texts = candidates.groupBy("lot", _fold_id()).agg(
        F.min(to_utf8_bytes("text")).alias("text")
    )
    texts = stage(texts.filter(F.length("text") <= max_bytes))
    sizes = sorted(texts.select("lot", F.length("text")).collect())
    n_in_budget = len(
        list(takewhile(max_bytes.__ge__, accumulate(size for _, size in sizes)))
    )
    max_sample_key = sizes[n_in_budget - 1]["lot"] if n_in_budget else -1

    sample, seen_hashes = [], set()
    for _, fold, text in sorted(texts.filter(F.col("lot") <= max_sample_key).collect()):
        text = normalize(text)
        words = text.split()
        # A cluster of near-duplicates would make all its words look predictive of its class.
        sketch = set(
            nsmallest(8, map(crc32, map(b" ".join, zip(words, words[1:], words[2:]))))
        )
        if 2 * len(sketch & seen_hashes) <= len(sketch):
            sample.append((fold, text))
        seen_hashes |= sketch
    return sample


@releasing_staged()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train on the documents whose `toxic` is 0 or 1 in `labels`; other labels are ignored.

    Dictionaries are trained on whole texts, up to `max_rows` and `max_bytes` per class.
    Calibration uses the out-of-fold gains of every labelled document. If there are no toxic
    examples, or no labels, no score reaches the threshold.
    """
    docs = docs.select("doc_id", "text")
    valid_labels = get_valid_labels(docs, labels, "toxic")
    classes = valid_labels.filter("label"), valid_labels.filter("NOT label")
    samples = [
        _sample_documents(docs, members, max_rows, max_bytes) for members in classes
    ]

    def train_excluding_fold(fold: int | None) -> Dictionaries:
        return train_dictionaries(
            *([text for f, text in rows if f != fold] for rows in samples)
        )

    gains = window_gains(
        [train_excluding_fold(fold) for fold in range(NUM_FOLDS)], _fold_id()
    )
    features = stage(
        prefilter_labelled_docs(docs, valid_labels).select(
            "doc_id", gains.alias("gains")
        )
    )
    examples = stage(lookup(features, valid_labels, "doc_id"))
    llrs = _calibrate_gains(examples)
    return ToxicityModel(
        train_excluding_fold(None), llrs, _calibrate_scores(examples, llrs)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of toxicity, and `predicted`, 1 if `score >= threshold`.

    The score uses the whole text and no other column. Null text is scored as empty text: a single
    window with zero gain. Duplicate rows get the same score, and empty input returns no rows.
    Other columns are preserved unless they share a name with an added column. Requires no shuffle.
    """
    gains = window_gains([model.dictionaries], F.lit(0)).alias("gains")
    packed = docs.select(F.struct("*").alias("row"), gains)
    with_evidence = packed.select("row", _log_likelihood_ratio(model.evidence))
    centre, slope, floor = model.curve
    score = floor + (1 - floor) / (1 + F.exp(slope * (centre - F.col("evidence"))))
    return unpack_rows(
        with_evidence, score=score, predicted=(score >= threshold).cast("int")
    )
