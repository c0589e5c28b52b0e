"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_WEIGHTS = [1 / (rank + 2) for rank in range(len(WORDS))]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "ÉCOLE École İK   no break\x1csplit \x85",
    "😀 astral 𝔘 planes 😀😀 here",
    "nul\x00inside\r\nline\r\nline\r\n",
]
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "row key _salt _hash count label lot hash words spans counts gains nodes a.b".split()


def prose(seed, n_words):
    words = random.Random(seed).choices(WORDS, ZIPF_WEIGHTS, k=n_words)
    return "".join(
        word + (".\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).strip()


def documents(spark, texts):
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def with_clashes(table):
    return table.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows):
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def row_counts(table, *columns):
    return Counter(map(tuple, table.select(*columns or "*").collect()))


def uses_python_udf(table):
    plan = table._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
