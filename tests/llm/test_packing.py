from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigatlas.llm.packing import (
    assign_batches,
    split_into_sequences,
    find_optimal_boundaries,
    build_padded_batches,
)
from sigatlas.llm.queries import length_batches
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    prose,
    create_docs_df,
    with_clashes,
)

# Synthetic test data.
WHITESPACE_SEPARATORS = ["\n", " ", "\xa0", "\n ", " \n", "\t\r\n"]
WORDS = ["a", "'s", "7", "\x1c", ". b", "é", "x\n", ""]
LONG_TEXTS = {
    "prose": prose(0, 30_000).replace("ba ", "ba's  \n "),
    "word list": "\n".join(prose(1, 30_000).split()),
    "csv row": ",".join(prose(2, 30_000).split()),
    "one word": "abc" * 15_000,
    "gaps": "".join(
        f"{sep * n}{word}"
        for sep in WHITESPACE_SEPARATORS
        for n in range(254, 260)
        for word in WORDS
    ),
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def total_padded_length(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.data(),
)
def test_bucket_boundaries_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 12))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_total = min(
        total_padded_length(histogram, [*bounds, max_length]) for bounds in candidates
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and total_padded_length(histogram, boundaries) == min_total
    )


@pytest.mark.parametrize("text", LONG_TEXTS.values(), ids=LONG_TEXTS)
def test_long_text_encoding_matches_reference_tokenizer(tokenizer, text):
    assert tokenizer.encode(text) == [
        *tokenizer.encoding.encode_ordinary(text),
        tokenizer.end_id,
    ]


def test_encodes_whitespace_run_that_overflows_reference_tokenizer(tokenizer):
    space_id, last_id = tokenizer.encoding.encode_ordinary("  x")
    assert tokenizer.encode(" " * 1_100_001 + "x") == [
        *[space_id] * 1_100_000,
        last_id,
        tokenizer.end_id,
    ]


def test_length_batches_preserves_token_counts(spark, small, tokenizer):
    docs = read_corpus_table(spark, small, "documents").collect()
    totals = length_batches(spark, small).groupBy("doc_id").sum("n_tokens")
    assert dict(totals.collect()) == {
        doc.doc_id: len(tokenizer.encode(doc.text)) for doc in docs
    }


def test_extra_columns_pass_through_despite_name_collisions(spark, tokenizer):
    sequences = split_into_sequences(documents(spark, ["a b", "c"]), tokenizer)
    input_df = sequences.withColumns(
        {"lane": F.lit("mine"), "rank": F.lit(-1), "slot": F.lit("old")}
    )
    assert row_counts(assign_batches(input_df), "lane", "rank", "slot") == {
        ("mine", -1, 0): 2
    }


def test_batches_contain_every_token_once_and_respect_token_budget(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed % 30) for seed in range(200)),
        prose(0, 5000),
    ]
    sequences = split_into_sequences(
        with_clashes(documents(spark, texts)), tokenizer, 64, True
    )
    assigned = assign_batches(sequences, n_buckets=4, token_budget=256)
    rows = sorted(assigned.collect())

    tokens = defaultdict(list)
    slots = defaultdict(list)
    for row in rows:
        assert row.token_start == len(tokens[row.doc_id]) and row.n_tokens == len(
            row.tokens
        )
        tokens[row.doc_id] += row.tokens
        slots[row.batch_id, row.padded_length].append(row.slot)
    assert tokens == {i: tokenizer.encode(text or "") for i, text in enumerate(texts)}
    assert sorted(batch for batch, _ in slots) == list(range(len(slots)))
    assert all(sorted(used) == list(range(len(used))) for used in slots.values())
    partial_batches = Counter(
        length for (_, length), used in slots.items() if len(used) != 256 // length
    )
    assert max(partial_batches.values()) == 1
    histogram = Counter(row.n_tokens for row in rows)
    min_total = total_padded_length(histogram, find_optimal_boundaries(histogram, 4))
    assert sum(row.n_tokens + row.padding for row in rows) == min_total

    for batch in build_padded_batches(assigned, pad_id=-1).collect():
        [width] = set(map(len, batch.input_ids))
        assert width * len(batch.input_ids) <= 256
        assert [width - ids.count(-1) for ids in batch.input_ids] == batch.lengths


def test_ties_and_duplicate_rows_get_unique_deterministic_slots(spark, tokenizer):
    docs = create_docs_df(spark, [(i % 7 or None, "same length") for i in range(50)])
    assignments = row_counts(
        assign_batches(split_into_sequences(docs, tokenizer), token_budget=9)
    )
    assert len(assignments) == 50
    assert assignments == row_counts(
        assign_batches(split_into_sequences(docs.repartition(5), tokenizer), 16, 9)
    )


def test_null_doc_ids_do_not_cause_partition_skew(spark, tokenizer, uncoalesced):
    docs = create_docs_df(
        spark, [(None, prose(length, length)) for length in range(300)]
    )
    assigned = assign_batches(split_into_sequences(docs, tokenizer), n_buckets=1)
    partition_sizes = Counter(
        row[-1] for row in assigned.select("*", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 300 and max(partition_sizes.values()) < 150


def test_hot_keys_are_spread_across_partitions_and_preserve_order(spark, uncoalesced):
    rows = (
        [(None, 0, 9)] * 900
        + [(7, 0, 4)] * 600
        + [(i, 0, 4 + i % 2 * 5) for i in range(300)]
    )
    sequences = spark.createDataFrame(rows, "doc_id long, piece int, n_tokens int")
    sort_key = F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(1 << 40))
    input_df = sequences.withColumns(
        {"lot": sort_key, "salt": F.lit("mine"), "_metadata": F.lit(1)}
    )
    assigned = assign_batches(input_df, n_buckets=2, token_budget=90)
    actual = assigned.withColumn("task", F.spark_partition_id()).collect()

    expected, first_batch = [], 0
    for length in (4, 9):
        keys, batch_size = (
            sorted(row.lot for row in actual if row.n_tokens == length),
            90 // length,
        )
        expected += [
            (first_batch + rank // batch_size, rank % batch_size, key)
            for rank, key in enumerate(keys)
        ]
        first_batch = expected[-1][0] + 1
    assert sorted((row.batch_id, row.slot, row.lot) for row in actual) == expected
    assert len(actual) == len(rows) and {row.salt for row in actual} == {"mine"}
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) < 600


def test_empty_input_and_insufficient_token_budget(spark, tokenizer):
    assert assign_batches(
        split_into_sequences(documents(spark, []), tokenizer)
    ).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        assign_batches(
            split_into_sequences(documents(spark, ["a b c"]), tokenizer), token_budget=2
        )
