"""Train one Zstandard dictionary on toxic text and another on non-toxic text.

Toxic documents consist mostly of ordinary language, so dictionaries trained on whole texts differ
mainly by noise. Each dictionary is therefore trained on the discriminative passages of its class:
overrepresented words and phrases for toxic text, and hard negatives (similar but benign passages)
for non-toxic text. All steps run on a bounded sample of labelled texts.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from sigatlas.llm.hash_arrays import find_run_starts
from sigatlas.llm.ngram_counts import extend_hash

MIN_MATCH = 6
# Minimum frequency ratio and log-likelihood ratio for a term to be overrepresented in toxic text.
MIN_OVERREPRESENTATION = 10
MIN_SUPPORT = 12
STEM_BYTES = (4, 5, 6, 7, 40)
# Longer phrases are found by merging overlapping n-grams.
MAX_PHRASE_WORDS = 4

_DELIMITERS = (string.punctuation + string.whitespace + "\0").encode()
_DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))
_SEGMENT_BYTES = 256
# The trainer's minimum input size, and the headroom it needs beyond the dictionary content.
_TRAINER_BYTES = 1 << 10
_TRAINER_SAMPLES = 8
_MIN_DICTIONARY_BYTES = 8


class Dictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


def _pad_words(*words: bytes) -> bytes:
    """Put two spaces around each word so whole-word matches compress better than partial ones."""
    return b"  ".join((b"", *words, b""))


def normalize(text: bytes) -> bytes:
    """Lowercase the text, replace punctuation with spaces and normalise whitespace."""
    lowered = text.decode(errors="replace").lower().encode()
    return _pad_words(*lowered.translate(_DELIMITERS_TO_SPACES).split())


class _TrainingSample:
    """The toxic texts followed by the non-toxic texts, encoded as one flat array of word ids."""

    def __init__(self, toxic: Sequence[bytes], non_toxic: Sequence[bytes]):
        tokens = pc.ascii_split_whitespace(pa.array([*toxic, *non_toxic], pa.string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.ids = encoded.indices.to_numpy()
        self.texts = (
            tokens.value_parent_indices().filter(is_word).to_numpy().view(np.uint64)
        )
        self.n_toxic_texts = len(toxic)
        self.n_toxic_words = int(np.searchsorted(self.texts, len(toxic)))
        self._text_bits = (len(toxic) + len(non_toxic)).bit_length()
        _, self.hits, self.misses = self.usage(self.ids, np.arange(len(self.ids)))

    def usage(self, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct keys of the terms at `starts`, with their document frequencies in
        toxic texts (`hits`) and non-toxic texts (`misses`)."""
        postings = np.sort(
            keys.astype(np.uint64) << self._text_bits | self.texts[starts]
        )
        postings = postings[find_run_starts(postings)]
        is_toxic = postings & (1 << self._text_bits) - 1 < self.n_toxic_texts
        runs = find_run_starts(postings >> self._text_bits)
        counts = (
            np.add.reduceat(mask, runs, dtype=np.int32)
            for mask in (is_toxic, ~is_toxic)
        )
        return postings[runs] >> self._text_bits, *counts

    def is_overused(self, hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
        """Flag overrepresented terms by a likelihood-ratio test against the toxic word share."""
        prior = self.hits.sum() / (self.hits.sum() + self.misses.sum())
        classes = (hits, prior), (misses, 1 - prior)
        llr = sum(
            n * np.log(np.maximum(n, 1) / (hits + misses) / p) for n, p in classes
        )
        is_frequent = hits / prior >= MIN_OVERREPRESENTATION * misses / (1 - prior)
        return (hits >= 2) & is_frequent & (llr >= MIN_SUPPORT)

    def phrases(
        self, is_allowed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, keys, start offsets) for the n-grams of allowed words, from bigrams upwards."""
        hashes = extend_hash(np.uint64(0), self.ids)
        is_valid = is_allowed
        for last in range(1, MAX_PHRASE_WORDS):
            hashes = extend_hash(hashes[:-1], self.ids[last:])
            is_valid = (
                is_valid[:-1]
                & is_allowed[last:]
                & (self.texts[:-last] == self.texts[last:])
            )
            yield last + 1, hashes[is_valid] >> self._text_bits, np.flatnonzero(
                is_valid
            )

    def passage(self, start: int, end: int) -> bytes:
        return _pad_words(*self.words[self.ids[start:end]])


def _has_overrepresented_stem(sample: _TrainingSample) -> np.ndarray:
    """Flag marker words: those that occur in toxic texts and have an overrepresented prefix."""
    stems = pa.array(
        [list({(word + b" ")[:size] for size in STEM_BYTES}) for word in sample.words]
    )
    word_ids = stems.value_parent_indices().to_numpy()
    stem_ids = stems.flatten().dictionary_encode().indices.to_numpy()
    counts = (
        np.bincount(stem_ids, freqs[word_ids]) for freqs in (sample.hits, sample.misses)
    )
    return (np.bincount(word_ids, sample.is_overused(*counts)[stem_ids]) > 0) & (
        sample.hits > 0
    )


def _find_overrepresented_phrases(
    sample: _TrainingSample, is_marker: np.ndarray
) -> Counter:
    """Count the spans of toxic text covered by overrepresented phrases of non-marker words."""
    # True at position i if words i - 1 and i belong to the same overrepresented phrase.
    is_joined = np.zeros(sample.n_toxic_words + 1, bool)
    for length, keys, starts in sample.phrases(~is_marker[sample.ids]):
        n_toxic = np.searchsorted(starts, sample.n_toxic_words)
        if 0 < n_toxic < len(starts):
            distinct, hits, misses = sample.usage(keys, starts)
            overrepresented = distinct[sample.is_overused(hits, misses)]
            match_starts = starts[:n_toxic][np.isin(keys[:n_toxic], overrepresented)]
            is_joined[match_starts[:, None] + np.arange(1, length)] = True
    span_starts, span_ends = np.flatnonzero(np.diff(is_joined)).reshape(-1, 2).T
    return Counter(map(sample.passage, span_starts, span_ends + 1))


def _pieces(passage: bytes) -> set[bytes]:
    return {passage[i : i + MIN_MATCH] for i in range(len(passage) - MIN_MATCH + 1)}


def _find_pairs_with_same_boundary(
    sample: _TrainingSample, is_marker: np.ndarray, phrases: Counter
) -> Counter:
    """Count non-marker bigrams with the same two bytes around the word boundary as a bigram in
    `phrases`. Skip those overrepresented in toxic text or in fewer than two non-toxic texts.
    """
    boundaries = np.zeros((256, 256), bool)
    for left, right in chain.from_iterable(
        pairwise(phrase.split()) for phrase in phrases
    ):
        boundaries[left[-1], right[0]] = True
    first_bytes, last_bytes = (
        np.array([word[i] for word in sample.words])[sample.ids] for i in (0, -1)
    )
    _, keys, starts = next(sample.phrases(~is_marker[sample.ids]))
    distinct, hits, misses = sample.usage(keys, starts)
    misses = misses * ~sample.is_overused(hits, misses)
    is_match = boundaries[last_bytes[starts], first_bytes[starts + 1]]
    keys, first_indices = np.unique(keys[is_match], return_index=True)
    pairs = zip(
        starts[is_match][first_indices],
        misses[np.searchsorted(distinct, keys)].tolist(),
    )
    return Counter(
        {sample.passage(start, start + 2): count for start, count in pairs if count > 1}
    )


def _find_hard_negatives(positives: Counter, negatives: Counter) -> Counter:
    """Select the most frequent negative for each set of byte shingles shared with the positives."""
    positive_shingles = set().union(*map(_pieces, positives))
    selected: dict[frozenset, bytes] = {}
    for passage in _sort_by_frequency(negatives):
        if shared := _pieces(passage) & positive_shingles:
            selected.setdefault(frozenset(shared), passage)
    return Counter({passage: negatives[passage] for passage in selected.values()})


def _sort_by_frequency(passages: Mapping[bytes, int]) -> list[bytes]:
    return sorted(passages, key=lambda passage: (-passages[passage], passage))


def find_contrastive_passages(
    toxic: Sequence[bytes], non_toxic: Sequence[bytes]
) -> tuple[Counter, Counter]:
    """Return the frequencies of discriminative toxic passages and of their non-toxic hard
    negatives. Expects normalised texts. Both results are empty if either class has no words.
    """
    sample = _TrainingSample(toxic, non_toxic)
    if not 0 < sample.n_toxic_words < len(sample.ids):
        return Counter(), Counter()
    is_marker = _has_overrepresented_stem(sample)
    hits = sample.hits
    misses = sample.misses
    padded = list(map(_pad_words, sample.words))
    positives = Counter(dict(compress(zip(padded, hits.tolist()), is_marker)))
    negatives = Counter(
        dict(compress(zip(padded, misses.tolist()), ~is_marker & (misses > 0)))
    )
    if phrases := _find_overrepresented_phrases(sample, is_marker):
        positives += phrases
        negatives += _find_pairs_with_same_boundary(sample, is_marker, phrases)
    return positives, _find_hard_negatives(positives, negatives)


def _train_zstd_dictionary(passages: Counter) -> bytes:
    """Train a Zstandard dictionary, then append any passages the trainer truncated or dropped.

    Passages are newline-delimited so that a match cannot span two of them.
    """
    lines = {
        passage + b"\n": passages[passage] for passage in _sort_by_frequency(passages)
    }
    if not lines:
        return b""
    n_bytes = sum(map(len, lines))
    # Weight passages by log frequency so that frequent ones do not crowd out rare ones.
    shifts = range(max(lines.values()).bit_length())
    samples = [
        line for shift in shifts for line, count in lines.items() if count >> shift
    ]
    samples *= 1 + max(_TRAINER_SAMPLES // len(lines), _TRAINER_BYTES // n_bytes)
    content = zstandard.train_dictionary(
        n_bytes + _TRAINER_BYTES,
        samples,
        k=_SEGMENT_BYTES,
        d=MIN_MATCH,
        split_point=1.0,
    ).as_bytes()
    included_lines = set(content.splitlines(keepends=True))
    return b"".join(
        [content, b"\n", *(line for line in lines if line not in included_lines)]
    )


def train_dictionaries(
    toxic: Sequence[bytes], non_toxic: Sequence[bytes]
) -> Dictionaries:
    """Train a raw-content dictionary for each class of normalised texts.

    The non-toxic dictionary is appended to the toxic one; otherwise the benign words in a window
    would cancel out the compression gain from a toxic word. The two dictionaries are identical if
    no passage discriminates between the classes.
    """
    toxic_dict, non_toxic_dict = map(
        _train_zstd_dictionary, find_contrastive_passages(toxic, non_toxic)
    )
    non_toxic_dict = non_toxic_dict.rjust(_MIN_DICTIONARY_BYTES, b"\n")
    return Dictionaries(toxic_dict + non_toxic_dict, non_toxic_dict)
