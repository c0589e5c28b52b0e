import math
import random
import re
from string import ascii_lowercase, punctuation, whitespace
from unittest.mock import patch

import pytest
import zstandard
from pyspark.sql import functions as F

from sigatlas.llm.dictionaries import (
    find_contrastive_passages,
    normalize,
    train_dictionaries,
)
from sigatlas.llm.queries import toxicity_scores
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.toxicity import (
    _create_compressor,
    score_toxicity,
    train_toxicity_model,
    window_gains,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    preserves_colliding_columns,
    prose,
    create_docs_df,
    with_clashes,
)

# Synthetic placeholders for real insults.
INSULTS = ["zorblax", "quuxwit", "snarfjaw", "ÿxplode"]
# Also synthetic. Each word is common in non-toxic texts; only the combinations are abusive.
ABUSIVE_PHRASES = ["le bade mi ra", "no se baka ti vo", "bafi pu bago"]


def rude(seed, n_words, insults=INSULTS):
    words = prose(seed, n_words).split()
    rng = random.Random(seed)
    for position in rng.sample(range(n_words), max(3, n_words // 30)):
        words[position] = rng.choice(insults)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(prose if seed % 4 else rude)(seed, 30 + seed) for seed in range(160)]
    labels = [(i, int(i % 4 == 0)) for i in range(160)] + [
        (160, 0),
        (161, None),
        (None, 1),
        (0, 1),
    ]
    return documents(spark, texts + EDGE_CASE_TEXTS), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(
        *map(with_clashes, labelled), max_rows=100, max_bytes=40_000
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        (prose if seed % 2 else rude)(seed, seed - 980) for seed in range(1000, 1200)
    ]
    rows = score_toxicity(documents(spark, texts), model).collect()
    assert sum(row.predicted != row.doc_id % 2 for row in rows) >= 196
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(1, 100_000)
    docs = documents(spark, [long_text, f"{long_text} {rude(2, 300).upper()}!"])
    assert row_counts(score_toxicity(docs, model), "doc_id", "predicted") == {
        (0, 0): 1,
        (1, 1): 1,
    }


def test_edge_cases_are_not_flagged_and_scores_depend_only_on_text(spark, model):
    docs = with_clashes(
        create_docs_df(
            spark, [(i, text) for text in EDGE_CASE_TEXTS for i in (1, 1, None)]
        )
    )
    rows = score_toxicity(docs.withColumn("score", F.lit("stale")), model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS) and preserves_colliding_columns(rows)
    assert all(row.score == scores[row.text] and not row.predicted for row in rows)
    assert scores[None] == scores[""]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_nothing_is_flagged_without_toxic_examples(labelled, condition):
    docs, labels = labelled
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(condition))
    )
    assert row_counts(scored_df, "predicted") == {(0,): docs.count()}


def test_held_out_accuracy_without_label_leakage(spark, medium, tmp_path):
    labels = read_corpus_table(spark, medium, "labels")
    scores = toxicity_scores(spark, medium).cache()
    confusion = row_counts(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )

    flipped = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", flipped.alias("toxic")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert row_counts(toxicity_scores(spark, str(tmp_path))) == row_counts(scores)
    scores.unpersist()


def test_every_marker_in_large_vocabulary_has_positive_compression_gain(spark):
    rng = random.Random(0)
    markers = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(30_000)]
    toxic = " ".join(markers).encode()
    ordinary = " ".join(map(str, range(30_000))).encode()
    dictionaries = train_dictionaries([toxic] * 20, [ordinary] * 20)
    gains = documents(spark, markers).select(window_gains([dictionaries], F.lit(0))[0])
    assert min(gains.collect()) > (0,)


def test_detects_abusive_phrases_made_of_common_words(spark):
    texts = [
        (
            prose(seed, 60 + seed % 200)
            if seed % 4
            else rude(seed, 60 + seed % 200, ABUSIVE_PHRASES)
        )
        for seed in range(1000)
    ]
    docs = documents(spark, texts)
    labels = [(i, int(i % 4 == 0)) for i in range(600)]
    model = train_toxicity_model(docs, make_labels_df(spark, labels))
    held_out_df = score_toxicity(docs.filter("doc_id >= 600"), model)
    confusion = row_counts(held_out_df, F.col("doc_id") % 4 == 0, "predicted")
    assert confusion[True, 1] >= 95 and confusion[False, 1] <= 3

    reversed_texts = [" ".join(reversed(text.split())) for text in texts[600::4]]
    assert (
        row_counts(
            score_toxicity(documents(spark, reversed_texts), model), "predicted"
        )[
            1,
        ]
        <= 5
    )


def test_each_dictionary_is_trained_on_passages_from_its_own_class():
    insults = [INSULTS[0], ABUSIVE_PHRASES[1]]
    toxic = [normalize(rude(seed, 90, insults).encode()) for seed in range(40)]
    ordinary = [normalize(prose(seed, 90).encode()) for seed in range(40, 200)]
    with patch.object(
        zstandard, "train_dictionary", wraps=zstandard.train_dictionary
    ) as train_spy:
        dictionaries = train_dictionaries(toxic, ordinary)
    for call, texts in zip(train_spy.call_args_list, (toxic, ordinary), strict=True):
        class_text = b"\n".join(texts)
        assert all(sample.rstrip(b"\n") in class_text for sample in set(call.args[1]))
    for insult in map(normalize, map(str.encode, insults)):
        assert insult in dictionaries.toxic and insult not in dictionaries.ordinary


@pytest.mark.parametrize(
    "toxic", [[], [b""], [b"  a  "], [b"  a  b  ", b"  a  b  c  d  e  "]]
)
@pytest.mark.parametrize("ordinary", [[], [b"  "], [b"  a  "], [b"  b  a  b  "]])
def test_insufficient_training_text_yields_identical_dictionaries(toxic, ordinary):
    assert find_contrastive_passages(toxic, ordinary) == ({}, {})
    assert len(set(train_dictionaries(toxic, ordinary))) == 1


def reference_gains(text, dictionaries):
    words = re.findall(
        f"[^{re.escape(punctuation + whitespace)}\\0]+", (text or "").lower()
    )
    remaining = "".join(f"  {word}" for word in words).encode() + b"  "
    gains = []
    compress_toxic, compress_ordinary = (
        _create_compressor(content).compress for content in dictionaries
    )
    while not gains or len(remaining) > 56 - 42:
        window = remaining[:56] + bytes(24)
        remaining = remaining[42:]
        gains.append(
            min(max(len(compress_ordinary(window)) - len(compress_toxic(window)), 0), 6)
        )
    return gains


def reference_score(gains, model):
    evidence = [model.evidence[gain] for gain in gains]
    ends = range(len(gains) + 1)
    max_subarray_sum = max(
        sum(evidence[start:end]) for end in ends for start in range(end + 1)
    )
    raw_score = math.asinh(
        max(sum(evidence), max_subarray_sum - 2 * math.log(len(ends)))
    )
    midpoint, slope, floor = model.curve
    return floor + (1 - floor) / (1 + math.exp(slope * (midpoint - raw_score)))


def test_gains_and_scores_match_python_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(n, n) for n in range(3, 200, 7) for make_text in (prose, rude)),
    ]
    docs = documents(spark, [*texts, f"{prose(1, 400)} {rude(2, 20)} {prose(3, 400)}"])
    gains_df = docs.withColumn("measured", window_gains([model.dictionaries], F.lit(0)))
    for row in score_toxicity(gains_df, model).collect():
        assert row.measured == reference_gains(row.text, model.dictionaries)
        assert row.score == pytest.approx(reference_score(row.measured, model))
