import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sigatlas.llm.decision_list import DecisionList, learn_decision_list
from sigatlas.llm.labelled import draw, get_valid_labels
from sigatlas.llm.quality import drop_low_quality, judge_quality, learn_quality_rules
from sigatlas.llm.queries import quality_verdicts
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.text import is_held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    preserves_colliding_columns,
    prose,
    create_docs_df,
    with_clashes,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            n - 1 for line, n in Counter(lines).items() if re.search(word_pattern, line)
        ),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_brute_force(spark):
    passage = prose(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        prose(2, 19),
        prose(2, 20),
        f"{passage} {prose(3, 42)} {passage}",
        f"{passage} {prose(3, 41)} {passage}",
        "x\n\n \nx\n \nx \n<#> a|b $%&*",
        prose(4, 100_000),
    ]
    actual = row_counts(
        judge_quality(documents(spark, texts), DecisionList()),
        "doc_id",
        *BASE_STAT_COLUMNS,
    )
    assert actual == Counter(
        (i, *compute_base_statistics(text or "")) for i, text in enumerate(texts)
    )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_decision_list(features[:3000], noisy_labels[:3000]).rules

    predicted = np.any([rule.holds(features[3000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[3000:]).mean() > 0.98
    assert len(rules) <= 5
    assert any(
        {condition.feature for condition in rule.conditions} >= {"a", "b"}
        for rule in rules
    )


def test_learned_rules_reject_unseen_low_quality_text_and_keep_long_prose(spark):
    def make_junk_text(seed):
        return (
            prose(seed, 60).upper()
            if seed % 2
            else prose(seed, 60).replace(" ", "### ")
        )

    texts = [prose(seed, 30 + seed) for seed in range(40)] + [
        make_junk_text(seed) for seed in range(40, 60)
    ]
    labels = make_labels_df(spark, [(i, int(i < 40)) for i in range(60)])
    rules = learn_quality_rules(
        with_clashes(documents(spark, texts)), with_clashes(labels)
    )

    long, short = prose(99, 50_000), prose(98, 25)
    test_rows = [
        (1, make_junk_text(70)),
        (2, make_junk_text(71)),
        (3, long),
        (None, short),
        (4, short),
        (4, short),
    ]
    docs = with_clashes(create_docs_df(spark, [*test_rows, (5, None)])).withColumn(
        "kept", F.lit("own")
    )
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.columns == docs.columns and preserves_colliding_columns(
        filtered_df.collect()
    )
    assert row_counts(filtered_df, "doc_id", "kept") == {
        (3, "own"): 1,
        (None, "own"): 1,
        (4, "own"): 2,
    }
    reasons = (
        judge_quality(docs, rules).where("doc_id < 3").select("rejected_by").collect()
    )
    assert {reason for (reason,) in reasons} <= set(map(str, rules.rules))


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, None), (None, 1), (9, 1)]]
)
def test_learns_no_rules_without_both_classes(spark, labels):
    docs = documents(spark, [prose(0, 50), prose(1, 50)])
    assert learn_quality_rules(docs, make_labels_df(spark, labels)) == DecisionList()


def test_empty_input_returns_no_verdicts(spark):
    docs = documents(spark, [])
    assert judge_quality(
        docs, learn_quality_rules(docs, make_labels_df(spark, [(0, 0)]))
    ).isEmpty()


def test_sample_is_bounded_deterministic_and_excludes_conflicting_labels(spark):
    labels = make_labels_df(spark, [*((i, i % 2) for i in range(500)), (0, 1), (1, 1)])
    valid_labels = get_valid_labels(documents(spark, [""] * 400), labels, "quality")
    assert valid_labels.count() == 399
    sample = row_counts(draw(valid_labels, 25))
    assert len(sample) == 25 and sample == row_counts(
        draw(valid_labels.repartition(5), 25)
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium):
    docs, labels = (
        read_corpus_table(spark, medium, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where(~is_held_out(3)))
    held_out_df = judge_quality(docs, rules).join(
        labels.where(is_held_out(3)), "doc_id"
    )
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert held_out_df.where("NOT base_failed").agg(F.avg(is_correct)).first()[0] > 0.97


def test_quality_verdicts_match_statistics_and_outperform_base_rules(spark, medium):
    texts = dict(
        read_corpus_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        read_corpus_table(spark, medium, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_verdicts(spark, medium).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert tuple(
            row[name] for name in BASE_STAT_COLUMNS
        ) == compute_base_statistics(texts[row.doc_id] or "")
        assert row.kept == (not row.base_failed and row.rejected_by is None)
    labelled = [(row, labels[row.doc_id] == 1) for row in rows if row.doc_id in labels]
    n_correct = sum(row.kept == is_good for row, is_good in labelled)
    assert n_correct > sum(row.base_failed != is_good for row, is_good in labelled)
