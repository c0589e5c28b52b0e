import math
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sigatlas.llm import hash_arrays, language_model
from sigatlas.llm.hash_arrays import MAX_VOLUMES, HashArrays, get_shard_ids, write_shard
from sigatlas.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_documents,
    train_language_model,
)
from sigatlas.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    prose,
    create_docs_df,
    with_clashes,
)

START, END = 0, 1
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 150) for seed in range(120)),
    "One",
    "ba ba ba ba ba ba",
]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 150),
    prose(500, 3000),
    "never SEEN before",
    "BA De",
]


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END]


class ReferenceModel:
    """Pure-Python reference for the n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(t for text in texts for t in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(Counter)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = FALLBACK_DISCOUNTS
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = tuple(
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                )
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.freed = {
            context: sum(
                self.discount(len(context) + 1, count) for count in next_counts.values()
            )
            for context, next_counts in self.following.items()
        }

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[i:] for i in range(self.order)))

    def discount(self, n, count):
        return (0, *self.discounts[n])[min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounted = next_counts[ngram[-1]] - self.discount(
            len(ngram), next_counts[ngram[-1]]
        )
        return (
            discounted + self.freed[ngram[:-1]] * backoff_prob
        ) / next_counts.total()

    def scores(self, text):
        counts = [self.words[token] for token in tokens(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
            sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
        )


def assert_scores_equal(spark, model, reference):
    rows = score_documents(
        with_clashes(documents(spark, SCORING_TEXTS)), model
    ).collect()
    assert len(rows) == len(SCORING_TEXTS) and preserves_colliding_columns(rows)
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    model_dir = str(tmp_path / "a model")
    train_language_model(
        with_clashes(documents(spark, TRAINING_TEXTS)), model_dir, order
    )
    model = load_language_model(spark, model_dir)
    reference = ReferenceModel(TRAINING_TEXTS, order)
    assert reference.discounts[1] != FALLBACK_DISCOUNTS
    assert_scores_equal(spark, model, reference)


def test_scores_unaffected_by_sharding_fan_out_local_copies_and_retries(
    spark, tmp_path, monkeypatch
):
    def write_then_fail_once(*args, **kwargs):
        write_shard(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    monkeypatch.setattr(language_model, "write_shard", write_then_fail_once)
    monkeypatch.setattr(hash_arrays, "MOUNTED_SCHEMES", ())
    monkeypatch.setattr(hash_arrays, "MAX_VOLUMES", 3)
    monkeypatch.setattr(language_model, "_BYTES_PER_SLICE", 9000)
    monkeypatch.setattr(language_model, "_TOKENS_PER_STEP", 700)
    docs = documents(spark, TRAINING_TEXTS)
    model = train_language_model(
        docs, str(tmp_path), tokens_per_shard=1000, max_fan_out=3
    )
    assert model.ngram_shards > 9 and len(list(tmp_path.glob("3-grams-*/*"))) == 3
    assert_scores_equal(spark, model, ReferenceModel(TRAINING_TEXTS, 3))


@pytest.mark.parametrize(
    "context", [(START, START), ("ba", "de"), ("unseen", "ba"), ("x", "y")]
)
def test_conditional_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    total = sum(
        reference.probability((*context, word)) for word in [*reference.words, "unseen"]
    )
    assert total == pytest.approx(1)


def test_empty_input_and_duplicate_rows(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    rows = score_documents(create_docs_df(spark, [(None, "a b")] * 2), model).collect()
    assert [row[2:] for row in rows] == [(3, 0, 0.0, 0.0, 1.0)] * 2
    assert score_documents(documents(spark, []), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), str(tmp_path))


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aAÉ"), min_size=1))
def test_tokenize_uses_ascii_whitespace_and_case_rules(texts):
    hashes, hash_indices, doc_indices = language_model._tokenize(pa.array(texts))
    assert list(zip(doc_indices, hashes[hash_indices])) == [
        (doc_index, xxh64_intdigest("" if token == END else token))
        for doc_index, text in enumerate(texts)
        for token in tokens(text)
    ]


@pytest.mark.parametrize(
    "n_keys, n_shards, kept",
    [(5000, 3, np.uint32), (70_000, 1, np.uint64), (5000, 2000, np.uint32)],
)
def test_hash_arrays_round_trip(tmp_path, n_keys, n_shards, kept):
    rng = np.random.default_rng(0)
    keys = np.unique(
        np.append(rng.integers(2**64, size=n_keys, dtype=np.uint64), ~np.uint64(0))
    )
    values = rng.integers(1, [[3], [2**40]], (2, len(keys)))
    shards_uri = f"{tmp_path.as_uri()}/shards"
    shard_ids = get_shard_ids(keys, n_shards)
    for shard in range(n_shards):
        write_shard(
            shards_uri,
            shard,
            keys[shard_ids == shard],
            values[:, shard_ids == shard],
            kept,
        )
    table = HashArrays(f"{tmp_path.as_uri()}/table", n_shards, 2, kept)
    for volume in range(table.n_volumes):
        table.bind(volume, shards_uri)

    with patch.object(table, "_search", wraps=table._search) as search_spy:
        assert np.array_equal(table.find(keys[::-1]), values[:, ::-1])
    assert search_spy.call_count == min(n_shards, MAX_VOLUMES)
    assert not table.find(rng.integers(2**64, size=5000, dtype=np.uint64)).any()
    assert table.find(keys[:0]).shape == (2, 0)


def test_vocabulary_shard_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_VOCABULARY_BYTES", 1)
    n_shards = spark.sparkContext.defaultParallelism + 3
    docs = documents(spark, [f"{i:0100}" for i in range(n_shards)])
    model = train_language_model(docs, str(tmp_path), order=1, tokens_per_shard=100)
    assert (model.word_shards, model.n_words) == (n_shards, n_shards + 1)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium):
    held_out = language_model_scores(spark, medium).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
