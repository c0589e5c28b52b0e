"""Tests comparing token counts with the reference tokenizer libraries run on full texts."""

from collections import Counter

import pyarrow as pa
import pytest

from sigatlas.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, token_counts
from sigatlas.llm.subwords import TokenizerFile, split_words
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.token_counts import count_pieces, count_tokens
from tests.llm.corpus import row_counts, documents, create_docs_df, with_clashes
from tests.llm.subword_texts import (
    TEXTS,
    reference_byte_tokenizer,
    reference_sentencepiece_tokenizer,
)

ROWS = [
    *enumerate(TEXTS),
    (3, "One"),
    (3, "another text"),
    (None, "no id"),
    (None, "no id"),
]


def expected_counts(rows, name=BYTE_TOKENIZER):
    tokenizer = (
        reference_byte_tokenizer()
        if name == BYTE_TOKENIZER
        else reference_sentencepiece_tokenizer()
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return Counter(
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_TOKENIZER])
def test_counts_match_reference_tokenizer(spark, name):
    counts = count_tokens(
        with_clashes(create_docs_df(spark, ROWS)), TokenizerFile.read(name)
    )
    assert row_counts(counts) == expected_counts(ROWS, name)


@pytest.mark.parametrize("max_common", [0, 200])
def test_pre_tokens_over_broadcast_limit_fall_back_to_join(
    spark, without_broadcasts, max_common
):
    counts = count_tokens(
        create_docs_df(spark, ROWS), TokenizerFile.read(BYTE_TOKENIZER), max_common
    )
    assert row_counts(counts) == expected_counts(ROWS)


def test_each_distinct_pre_token_is_counted_once(spark):
    docs = documents(spark, ["it's it, it<|endoftext|>", " it zqzq"])
    assert sorted(
        row_counts(count_pieces(docs, TokenizerFile.read(BYTE_TOKENIZER))).elements()
    ) == [
        (" it", 3, 1),
        (" zqzq", 1, 4),
        ("'s", 1, 1),
        (",", 1, 1),
        ("<|endoftext|>", 1, 1),
        ("it", 1, 1),
    ]


def test_latin_character_classes_match_reference_tokenizer():
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER).load()
    reference = reference_byte_tokenizer().pre_tokenizer
    for text in (
        f"a{char}1{char}.{char}\t{char} {char}" for char in map(chr, range(0x300))
    ):
        spans = (span for _, span in reference.pre_tokenize_str(text))
        assert tokenizer.pre_tokens(text) == [text[start:end] for start, end in spans]


def test_splits_words_at_spaces_after_visible_characters():
    texts = pa.array(["skipped", "a b  c\n d\xa0 é f ", "", " g"])[1:]
    assert split_words(texts).cast(pa.list_(pa.string())).to_pylist() == [
        ["a", " b", "  c\n d\xa0 é", " f "],
        [],
        [" g"],
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(x'61FF2062' AS STRING) AS text")
    counts = count_tokens(docs, TokenizerFile.read(BYTE_TOKENIZER))
    assert row_counts(counts) == {
        (1, 4, len(reference_byte_tokenizer().encode("a\ufffd b"))): 1
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_has_no_tokens(spark, rows):
    counts = count_tokens(
        create_docs_df(spark, rows), TokenizerFile.read(BYTE_TOKENIZER)
    )
    assert row_counts(counts) == expected_counts(rows)


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(
        ValueError, match="no plain byte-level or SentencePiece tokenizer"
    ):
        TokenizerFile.read("word_bpe_49k.json")


def test_query_counts_tokens_for_every_sample_document(spark, medium):
    rows = (
        read_corpus_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    result = token_counts(spark, medium)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert row_counts(result) == Counter(
        (*row, row[2] > 1024) for row in expected_counts(rows)
    )
