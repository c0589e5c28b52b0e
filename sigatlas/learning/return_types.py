"""Predict a function's return type from its name, owner and arguments."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.text import split_function_name
from sigatlas.learning.features import hash_features, is_held_out, tokens

NO_RETURN = "none"
OTHER_RETURN = "other"


def predict_return_type(
    functions: DataFrame, n_common: int = 8, n_features: int = 1 << 16
) -> DataFrame:
    """Train on 80% of the signatures; return `label` and `predicted` for the holdout set.

    A label is one of the `n_common` most frequent return types in training, `other` or `none`.
    Naive Bayes trains in a single counting pass, so the results are deterministic.
    """
    words = split_function_name("proto")
    verb = F.get(words, 0)
    takes_self = F.get("arg_keys", 0) == F.col("owner_key")
    feature_tokens = tokens(
        word=words,
        verb=F.array(verb),
        verb_and_arity=F.array(F.concat_ws(" ", verb, F.size("arg_keys"))),
        verb_and_receiver=F.array(F.concat_ws(" ", verb, takes_self)),
        owner=F.array("owner_key"),
        argument=F.col("arg_keys"),
    )
    tokenized = functions.withColumn("tokens", feature_tokens)
    signatures = hash_features(tokenized, "proto_qual", n_features, return_key=F.min)

    return_key = F.col("return_key")
    type_counts = (
        signatures.filter(~is_held_out() & return_key.isNotNull())
        .groupBy(return_key)
        .count()
    )
    common_types = [
        key
        for key, _ in type_counts.orderBy(F.desc("count"), return_key).take(n_common)
    ]
    label = F.when(return_key.isNull(), NO_RETURN).when(
        return_key.isin(common_types), return_key
    )
    examples = signatures.withColumn("label", label.otherwise(OTHER_RETURN))
    training = examples.filter(~is_held_out())
    holdout = examples.filter(is_held_out())

    labels = sorted(name for (name,) in training.select("label").distinct().collect())
    if not labels:
        return holdout.select(
            "proto_qual", "label", F.lit(OTHER_RETURN).alias("predicted")
        )
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    indexed = training.select(
        "features",
        label_index.alias(
            "class", metadata={"ml_attr": {"type": "nominal", "vals": labels}}
        ),
    )
    model = NaiveBayes(labelCol="class", smoothing=0.01).fit(indexed)
    predicted = F.lit(labels)[F.col("prediction").cast("int")]
    return model.transform(holdout).select(
        "proto_qual", "label", predicted.alias("predicted")
    )
