"""Tests for the ML models: holdout quality, label leakage, determinism and insufficient data."""

import random
import re
import zlib
from collections import Counter
from math import log1p

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigatlas.learning.crate_topics import cluster_crates
from sigatlas.learning.deprecation_risk import predict_deprecation
from sigatlas.learning.features import hash_features, is_held_out
from sigatlas.learning.return_types import predict_return_type
from sigatlas.learning.type_roles import related_types
from sigatlas.operators.records import normalize_generics
from sigatlas.queries import learning
from sigatlas.queries.inputs import read_functions
from sigatlas.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    to_multiset,
    declaration,
    evaluate_sql_definition,
    make_input_df,
    function,
    read_rows,
)


def held_out(signature):
    return zlib.crc32(signature.encode()) % 5 == 0


def words(proto):
    return [word for word in proto.split("<")[0].split("_") if word]


def with_hidden_labels(spark, data_dir, label_col):
    """Return the functions repartitioned to change row order, with holdout labels set to null."""
    functions_df = read_functions(spark, data_dir).repartition(5)
    return functions_df.withColumn(label_col, F.when(~is_held_out(), F.col(label_col)))


def test_return_type_model_beats_majority_class_baseline(spark, medium):
    by_signature = read_functions(spark, medium).groupBy("proto_qual")
    return_keys = dict(by_signature.agg(F.min("return_key")).collect())
    train_counts = Counter(
        key for signature, key in return_keys.items() if key and not held_out(signature)
    )
    top_keys = sorted(train_counts, key=lambda key: (-train_counts[key], key))[:8]
    label_by_key = {None: "none", **{key: key for key in top_keys}}
    labels = {
        signature: label_by_key.get(key, "other")
        for signature, key in return_keys.items()
    }

    result = learning.predict_return_type(spark, medium).toPandas()
    assert dict(zip(result.proto_qual, result.label)) == {
        signature: label for signature, label in labels.items() if held_out(signature)
    }
    baseline_accuracy = result.label.value_counts(normalize=True).max()
    assert (result.label == result.predicted).mean() > baseline_accuracy + 0.3

    masked_result_df = predict_return_type(
        with_hidden_labels(spark, medium, "return_key")
    )
    assert_rows_equal(
        masked_result_df.drop("label"), *zip(result.proto_qual, result.predicted)
    )


def test_deprecation_risk_ranks_deprecated_signatures_first(spark, medium):
    result = learning.predict_deprecation(spark, medium).toPandas()
    assert result.proto_qual.map(held_out).all() and result.risk.between(0, 1).all()
    positives = result.is_deprecated.sum()
    negatives = (~result.is_deprecated).sum()
    u_statistic = (
        result.risk.rank()[result.is_deprecated].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.8

    masked_result_df = predict_deprecation(
        with_hidden_labels(spark, medium, "deprecated")
    )
    risks = dict(masked_result_df.drop("is_deprecated").collect())
    assert risks == pytest.approx(dict(zip(result.proto_qual, result.risk)), abs=1e-7)


def test_clustering_reduces_within_cluster_variance(spark, medium):
    words_by_crate = {}
    for row in read_rows(medium, "fn_decl"):
        words_by_crate.setdefault(row["src_crate"], set()).update(words(row["proto"]))
    result_df = learning.cluster_crates(spark, medium)
    crates, n_words, clusters = map(np.array, zip(*result_df.collect()))
    assert dict(zip(crates, n_words)) == {
        crate: len(tokens) for crate, tokens in words_by_crate.items()
    }
    assert set(clusters) <= set(range(12))

    vocabulary = sorted(set().union(*words_by_crate.values()))
    vectors = np.array(
        [[word in words_by_crate[crate] for word in vocabulary] for crate in crates]
    )
    vectors = vectors / np.sqrt(n_words)[:, None]

    def inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        inertia(vectors[clusters == cluster]) for cluster in set(clusters)
    ) <= 0.9 * inertia(vectors)
    assert to_multiset(
        cluster_crates(read_functions(spark, medium).repartition(5))
    ) == to_multiset(result_df)


def test_clustering_recovers_topics_with_large_vocabulary(spark):
    crates_df = spark.range(120).withColumn("topic", F.col("id") % 12)
    crate_words_df = crates_df.withColumn(
        "word", F.explode(F.sequence(F.lit(1), F.lit(6000)))
    )
    functions_df = crate_words_df.where(
        F.pmod(F.hash("id", "word"), F.lit(10)) > 0
    ).select(
        F.col("id").cast("string").alias("src_crate"),
        F.concat_ws("x", "topic", "word").alias("proto"),
    )
    topic_clusters = {
        (int(row.src_crate) % 12, row.cluster)
        for row in cluster_crates(functions_df).collect()
    }
    assert len(topic_clusters) == len({cluster for _, cluster in topic_clusters}) == 12


def test_hash_features_merges_tokens_per_signature(spark):
    rows = [("f", ["a", "b"], 2), ("f", ["b", "c"], 1), ("g", [], 3)]
    examples_df = spark.createDataFrame(
        rows, "key string, tokens array<string>, label int"
    )
    merged = hash_features(examples_df, "key", 1 << 20, label=F.min).collect()
    assert sorted(
        (key, list(features.values), label) for key, features, label in merged
    ) == [
        ("f", [1.0, 1.0, 1.0], 1),
        ("g", [], 3),
    ]


@pytest.mark.parametrize("clue", ["owner", "argument", "word"])
def test_return_type_model_uses_owner_argument_and_name_features(spark, clue):
    def make_example(index):
        features = {
            "owner": "a::T",
            "argument": "u8",
            "word": "mid",
            clue: f"clue{index % 3}",
        }
        arguments = ["u8"] * 4 + [features["argument"]]
        return function(
            features["owner"],
            f"get_{features['word']}_{index}",
            arguments,
            f"R{index % 3}",
        )

    functions_df = normalize_generics(
        make_input_df(spark, "fn_decl", map(make_example, range(150)))
    )
    result_df = predict_return_type(functions_df)
    assert not result_df.isEmpty() and result_df.where("label != predicted").isEmpty()


@pytest.mark.parametrize("names", [[], ["_"], ["a"], ["c"], list("abcdefghijklmn")])
def test_models_handle_insufficient_training_data(spark, names):
    rows = [
        function(None, name, crate=crate) for name in names for crate in ("one", "copy")
    ]
    functions_df = normalize_generics(make_input_df(spark, "fn_decl", rows))
    holdout = [f"{name}()" for name in names if held_out(f"{name}()")]
    expected_prediction = "none" if len(holdout) < len(names) else "other"
    assert_rows_equal(
        predict_return_type(functions_df),
        *((sig, "none", expected_prediction) for sig in holdout),
    )
    assert_rows_equal(
        predict_deprecation(functions_df), *((sig, False, 0.0) for sig in holdout)
    )
    clusters = [row.cluster for row in cluster_crates(functions_df).collect()]
    assert clusters == ([0, 0] if any(map(words, names)) else [])


def test_related_types_match_brute_force_nearest_neighbors(spark, odd):
    types = {row["lookup_key"] for row in read_rows(odd, "type_decl")} - {"{BareFn}"}
    types = {key for key in types if "***" not in key}
    for _, name, _, owner, generics, return_key, arguments, _ in to_multiset(
        evaluate_sql_definition("normalize_generics", odd)
    ):
        type_params = {*generics, *re.findall(r"(?<=[< ])\w+", name)}
        keys = filter(None, (owner, return_key, *arguments))
        types -= {key for key in keys if key.split("::")[-1] in type_params}
    signatures = {
        (
            signature,
            tuple(words(name)[:1]),
            owner,
            return_key,
            *dict.fromkeys(arguments),
        )
        for _, name, signature, owner, _, return_key, arguments, _ in to_multiset(
            evaluate_sql_definition("normalize_generics", odd)
        )
    }
    cooccurrences = Counter()
    for _, verb, owner, return_key, *arguments in signatures:
        for kind, key in [
            ("owner", owner),
            ("return", return_key),
            *(("arg", arg) for arg in arguments),
        ]:
            contexts = [f"named {word}" for word in verb]
            contexts += [f"owned by {owner}"] if owner and kind != "owner" else []
            contexts += (
                [f"returning {return_key}"] if return_key and kind != "return" else []
            )
            cooccurrences.update(
                (key, f"{kind} of functions {context}")
                for context in contexts
                if key in types
            )
    marginal_counts = Counter(
        type_or_role for pair in cooccurrences.elements() for type_or_role in pair
    )
    types_per_role = Counter(role for _, role in cooccurrences)
    weights = {}
    for (key, role), count in cooccurrences.items():
        lift = (
            count / marginal_counts[key] * cooccurrences.total() / marginal_counts[role]
        )
        weights[key, role] = round(
            log1p(count) * log1p(lift) / log1p(types_per_role[role]), 4
        )

    expected = []
    for key in types:
        best_matches = {}
        for (other_key, role), weight in weights.items():
            if other_key != key and (key, role) in weights:
                candidate = (-weight * weights[key, role], other_key, role)
                best_matches[other_key] = min(
                    candidate, best_matches.get(other_key, candidate)
                )
        for rank, (neg_score, other_key, role) in enumerate(
            sorted(best_matches.values())[:5], start=1
        ):
            expected.append((key, rank, other_key, round(-neg_score, 9), role))
    assert expected
    assert_rows_equal(learning.related_types(spark, odd), *expected)


def test_related_types_share_contexts_in_holdout_set(spark, medium):
    functions_df = read_functions(spark, medium)
    neighbors_df = related_types(
        functions_df.where(~is_held_out()), read_table(spark, medium, "type_decl")
    )
    contexts = {}
    for row in functions_df.where(is_held_out()).collect():
        for kind, keys in (("arg", row.arg_keys), ("return", [row.return_key])):
            for key in keys:
                contexts.setdefault(key, set()).add((kind, row.owner_key))
    pairs = sorted(neighbors_df.select("lookup_key", "related_key").collect())
    types, neighbors = zip(*(pair for pair in pairs if set(pair) <= contexts.keys()))

    def overlap_rate(candidates):
        return np.mean(
            [
                bool(contexts[a] & contexts[b])
                for a, b in zip(types, candidates)
                if a != b
            ]
        )

    # Permutation baseline: preserve each neighbor's frequency but randomize the pairing.
    shuffled = random.Random(0).sample(neighbors, len(neighbors))
    assert len(types) > 500 and overlap_rate(neighbors) > 3 * overlap_rate(shuffled)


def test_frequent_type_does_not_dominate_nearest_neighbors(spark):
    rows = [function(f"a::M{n}", f"f{n}", ["str"]) for n in range(40)]
    rows += [
        function("a::Canvas", "draw", [key]) for key in ("a::Line", "a::Arc", "str")
    ]
    rows += [function("a::Canvas", "draw_text", ["str"])]
    types_df = make_input_df(
        spark, "type_decl", map(declaration, ["a::Line", "a::Arc", "str"])
    )
    neighbors_df = related_types(
        normalize_generics(make_input_df(spark, "fn_decl", rows)), types_df, k=1
    )
    assert (
        dict(neighbors_df.select("lookup_key", "related_key").collect())["a::Line"]
        == "a::Arc"
    )
