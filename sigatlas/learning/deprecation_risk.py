"""Score a function's deprecation risk by its similarity to deprecated functions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.paths import split_path
from sigatlas.functions.text import split_function_name
from sigatlas.learning.features import hash_features, is_held_out, tokens

_ITERATIONS = 25


def predict_deprecation(functions: DataFrame, n_features: int = 1 << 18) -> DataFrame:
    """Train on 80% of the signatures; return `is_deprecated` and `risk` for the holdout set.

    APIs are deprecated by type, module or naming scheme, so the logistic regression uses the
    owner, its path segments, the crate and the words of the function name as features.
    """
    feature_tokens = tokens(
        crate=F.array("src_crate"),
        owner=F.array("owner_key"),
        module=F.array(F.regexp_replace("owner_key", r"::[^:]*\z", "")),
        segment=F.coalesce(split_path("owner_key"), F.array()),
        word=split_function_name("proto"),
    )
    labeled = functions.withColumns(
        {"tokens": feature_tokens, "is_deprecated": F.col("deprecated").isNotNull()}
    )
    examples = hash_features(labeled, "proto_qual", n_features, is_deprecated=F.bool_or)
    training = examples.filter(~is_held_out())
    holdout = examples.filter(is_held_out())

    n_examples, n_deprecated = training.agg(
        F.count("*"), F.count_if("is_deprecated")
    ).first()
    if n_deprecated in (0, n_examples):
        risk = F.lit(float(n_deprecated > 0))
    else:
        # An L2 penalty of 1/n is a fixed prior on each weight, which matters less with more data.
        regression = LogisticRegression(
            regParam=1 / n_examples, standardization=False, maxIter=_ITERATIONS
        )
        model = regression.fit(
            training.withColumn("label", F.col("is_deprecated").cast("double"))
        )
        holdout = model.transform(holdout)
        risk = vector_to_array("probability")[1]
    return holdout.select("proto_qual", "is_deprecated", risk.alias("risk"))
