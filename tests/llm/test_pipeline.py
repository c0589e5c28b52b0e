from collections import defaultdict

import pytest

import corpus_pipeline
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.tokenizer import Tokenizer
from sigatlas.sources.staging import stage
from tests.llm.corpus import prose, with_clashes

BENCHMARK_QUESTION = prose(900, 40)
# Fake credential, used only for testing.
TEXT_WITH_SECRET = f'{prose(901, 80)} token = "0123456789abcdef0123"'
CLEAN_TEXTS = {i: prose(i, 40 + i) for i in range(30)}
LOW_QUALITY_TEXTS = {100 + i: prose(100 + i, 50).replace(" ", " | ") for i in range(9)}
LOW_QUALITY_TEXTS |= {110: None, 111: ""}
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[3],
    201: CLEAN_TEXTS[4].replace(" ", "  ").replace("b", "B"),
}
TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | DUPLICATE_TEXTS
    | {300: f"{prose(300, 100)} {BENCHMARK_QUESTION}", 400: TEXT_WITH_SECRET}
)


def write_corpus(spark, corpus_dir, texts):
    rows = [(i, text, None, "source", len(text or "")) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = [(i, int(i in CLEAN_TEXTS), 0) for i in texts if i is not None and i < 106]
    tables = {
        "documents": with_clashes(spark.createDataFrame(rows + rows[:1], schema)),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, TEXTS)
    docs = input_docs = read_corpus_table(spark, corpus_dir, "documents")
    expected = dict(TEXTS)
    for (name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [LOW_QUALITY_TEXTS, DUPLICATE_TEXTS, [300], []]
    ):
        docs = stage(transform(spark, docs, corpus_dir))
        expected = {i: text for i, text in expected.items() if i not in dropped_ids}
        if name == "secret_scan":
            expected[400] = TEXT_WITH_SECRET.replace(
                "0123456789abcdef0123", "[REDACTED]"
            )
        assert docs.dtypes == input_docs.dtypes
        assert (
            dict(
                docs.filter("n_chars = length(text)").select("doc_id", "text").collect()
            )
            == expected
        )


@pytest.mark.parametrize("texts, packed", [(TEXTS, [*CLEAN_TEXTS, 400]), ({}, [])])
def test_run_packs_each_retained_document_once(spark, tmp_path, texts, packed):
    batches = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert sorted(row.doc_id for row in batches.collect()) == packed


def test_run_packs_all_tokens_for_long_texts_and_null_ids(spark, tmp_path):
    long_text = prose(500, 40_000)
    edge_cases = {500: f"{long_text} {TEXT_WITH_SECRET}", None: prose(501, 60)}
    corpus_dir = write_corpus(
        spark, tmp_path, TEXTS | edge_cases | {502: edge_cases[500]}
    )
    rows = corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect()

    tokens = defaultdict(list)
    tokenizer = Tokenizer.load()
    for row in rows:
        tokens[row.doc_id] += row.tokens
    retained = CLEAN_TEXTS | {400: TEXT_WITH_SECRET} | edge_cases
    redacted = {
        i: text.replace("0123456789abcdef0123", "[REDACTED]")
        for i, text in retained.items()
    }
    assert tokens == {i: tokenizer.encode(text) for i, text in redacted.items()}
    assert len({(row.batch_id, row.slot) for row in rows}) == len(rows)
    assert all(len(row.tokens) + row.padding == row.padded_length for row in rows)
