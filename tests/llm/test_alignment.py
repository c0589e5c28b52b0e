"""Test token alignment against a sequential reference implementation that tokenizes whole texts."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from sigatlas.llm.alignment import (
    align_tokens,
    find_common_boundaries,
    count_links,
    score_links,
)
from sigatlas.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_alignment
from sigatlas.llm.subwords import TokenizerFile
from sigatlas.llm.tables import read_corpus_table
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


@pytest.fixture(scope="module")
def files():
    return TokenizerFile.read(BYTE_TOKENIZER), TokenizerFile.read(PIECE_TOKENIZER)


def piece_bytes(piece):
    if byte_match := re.fullmatch("<0x(..)>", piece):
        return bytes.fromhex(byte_match[1])
    return piece.replace("\u2581", " ").encode()


def reference_groups(rows):
    a_tokenizer = reference_byte_tokenizer(specials_as_text=True)
    b_tokenizer = reference_sentencepiece_tokenizer()

    def align_text(text):
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b = b_tokenizer.encode(text)
        b_bytes = [piece_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in b]
        if b"".join(b_bytes) != f" {text}".encode():
            return []
        # Byte-level tokens use one character per byte, so len() gives the byte length.
        token_iters = [zip(a.ids, map(len, a.tokens)), zip(b, map(len, b_bytes))]
        groups, offsets = [], [0, 0]
        while token := next(token_iters[side := int(offsets[1] < offsets[0])], None):
            if offsets[0] == offsets[1]:
                groups.append(([], []))
            groups[-1][side].append(token[0])
            offsets[side] += token[1]
        return groups

    return [(doc_id, align_text(text or "")) for doc_id, text in rows]


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_summaries(rows):
    aligned = reference_groups(rows)
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def summarize(doc_id, groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        return (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(notation(groups).encode()).hexdigest() if groups else "",
        )

    return Counter(summarize(*row) for row in aligned)


def test_groups_end_at_common_boundaries():
    assert find_common_boundaries([2, 3, 7, 9], [1, 3, 4, 6, 7, 9]) == (
        [0, 2, 3, 4],
        [0, 2, 5, 6],
    )
    assert find_common_boundaries([], []) == ([0], [0])


def test_groups_match_whole_text_reference(spark, files):
    rows = align_tokens(with_clashes(create_docs_df(spark, ROWS)), *files).collect()
    expected = Counter(
        (doc_id, notation(groups)) for doc_id, groups in reference_groups(ROWS)
    )
    assert Counter((row.doc_id, notation(row.groups)) for row in rows) == expected
    for row in rows:
        assert row.notation == notation(row.groups)
        assert row.links == [a[-1] << 32 | b[-1] for a, b in row.groups]


def test_one_linked_token_is_suffix_of_the_other(spark, files):
    a_bytes, b_bytes = (file.load().token_bytes().to_pylist() for file in files)
    for link in count_links(
        align_tokens(create_docs_df(spark, ROWS), *files, ["links"])
    ).collect():
        a, b = a_bytes[link.a], b_bytes[link.b]
        assert a and b and (a.endswith(b) or b.endswith(a))


def test_tied_links_all_count_as_best(spark):
    first, second, third = (a << 32 | 9 for a in (1, 2, 3))
    rows = [(1, [first, first, third]), (2, [second]), (2, [second]), (3, [])]
    scored = score_links(spark.createDataFrame(rows, "number long, links array<long>"))
    assert row_counts(scored) == {(1, 3, 2, 5): 1, (2, 1, 1, 2): 2, (3, 0, 0, 0): 1}


def test_text_that_fails_round_trip_has_no_tokens(spark, files):
    invalid_utf8 = spark.sql("SELECT 9L AS doc_id, CAST(x'61FF2062' AS STRING) AS text")
    docs = documents(spark, [None, "", "a \u2581 b"]).union(invalid_utf8)
    rows = align_tokens(docs, *files).drop("doc_id").collect()
    assert rows == [(0, 0, 0, [], "", [])] * 4


def test_empty_input_returns_no_alignments(spark, files):
    assert score_links(align_tokens(documents(spark, []), *files)).isEmpty()


def test_alignment_query_summarizes_every_document(spark, small, tmp_path):
    rows = (
        read_corpus_table(spark, small, "documents").select("doc_id", "text").collect()
        + ROWS
    )
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = tokenizer_alignment(spark, tmp_path)
    int_cols = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result.dtypes == [
        *((name, "bigint") for name in int_cols),
        ("groups_sha256", "string"),
    ]
    assert row_counts(result) == reference_summaries(rows)
