"""An interpolated modified Kneser-Ney word n-gram model for perplexity scoring.

Spark counts every n-gram in the corpus without pruning. The counts of each order are stored as
sorted hash arrays and used to derive the continuation and context counts of the next lower order.
Workers memory-map those arrays, so scoring needs no shuffle or broadcast.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or blank
text has only the end token. Each text is left-padded with enough start tokens to give its first
token a full context. Only the `text` column is read, and rows are not deduplicated.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise, product
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from sigatlas.llm.hash_arrays import HashArrays, find_run_starts, write_shard
from sigatlas.llm.ngram_counts import BLOCKS_SCHEMA, MAX_FAN_OUT, Exchange, extend_hash
from sigatlas.llm.rows import unpack_rows
from sigatlas.llm.text import null_to_empty
from sigatlas.sources.files import Location
from sigatlas.sources.staging import releasing_staged, create_temporary_folder
from sigatlas.sources.task_files import ensure_empty_folder

ORDER = 3
TOKENS_PER_SHARD = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or skewed to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each vocabulary shard covers this many bytes of text times `tokens_per_shard`.
_VOCABULARY_BYTES = 32
_BYTES_PER_SLICE = 6 << 20
_TOKENS_PER_STEP = 1 << 20
_UNKNOWN, _START, _FIRST_WORD = range(3)
# Every n-gram stores its count. Below the highest order it also stores context statistics: the
# total count of its extensions and the number of extensions with a count of 1, 2 and 3+.
_WIDTH_WITH_CONTEXT = 5
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    folder: str
    # Unique subfolder suffix that stops executors from reusing an earlier model's cached files.
    tag: str
    n_tokens: int
    n_words: int
    word_shards: int
    ngram_shards: int
    # Per-order discounts for counts of 1, 2 and 3+.
    discounts: Sequence[Sequence[float]]
    # Context statistics for the empty context.
    root: Sequence[int]

    @property
    def order(self) -> int:
        return len(self.discounts)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train_language_model` saved to `folder`."""
    metadata = json.loads(Location(spark, f"{folder}/{_METADATA_FILE}").read_text())
    return LanguageModel(
        **{**metadata, "folder": Location(spark, folder).uri().rstrip("/")}
    )


def _get_vocabulary_table(folder: str, tag: str, n_shards: int) -> HashArrays:
    return HashArrays(f"{folder}/words-{tag}", n_shards, width=2, kept=np.uint64)


def _get_ngram_tables(
    folder: str, tag: str, n_shards: int, order: int
) -> list[HashArrays]:
    widths = enumerate([_WIDTH_WITH_CONTEXT] * (order - 1) + [1], start=1)
    return [
        HashArrays(f"{folder}/{n}-grams-{tag}", n_shards, width) for n, width in widths
    ]


def _compact_shards(spark: SparkSession, tables: Mapping[str, HashArrays]) -> None:
    """Compact the shards in each folder into its table's volumes, using one task per volume."""

    def write_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume, (shards_uri, table) in product(
                batch["id"].to_pylist(), tables.items()
            ):
                table.bind(volume, shards_uri)
            yield batch

    [n_volumes] = {table.n_volumes for table in tables.values()}
    spark.range(n_volumes, numPartitions=n_volumes).mapInArrow(
        write_volumes, "id long"
    ).collect()


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each bounded in byte size apart from its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    n_chunks = math.ceil((lengths.sum() + 1) / _BYTES_PER_SLICE)
    chunk_ids = (lengths.cumsum() - lengths) * n_chunks // (lengths.sum() + 1)
    return (
        texts[start:end]
        for start, end in pairwise([*find_run_starts(chunk_ids), len(texts)])
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, and each token's index into those hashes and `texts`."""
    # A trailing space yields an empty token. No word is empty, so it serves as the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), *pa.array(["", " "], texts.type)
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    tokens = token_lists.flatten().dictionary_encode()
    distinct_tokens = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
    )
    return (
        hashes,
        tokens.indices.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy(),
    )


def _iter_padded_chunks(
    ids: np.ndarray, text_indices: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Left-pad each text with start tokens and yield chunks of ids that overlap by `order - 1`."""
    pad_positions = np.repeat(find_run_starts(text_indices), order - 1)
    padded_ids = np.insert(ids, pad_positions, _START)
    for start in range(0, len(padded_ids) - order + 1, _TOKENS_PER_STEP):
        yield padded_ids[start : start + _TOKENS_PER_STEP + order - 1]


def _collect_and_release(summary: DataFrame) -> list[Row]:
    """Collect a small DataFrame and delete its shuffle files without waiting for Spark's cleanup."""
    rows = summary.collect()
    summary._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return rows


@releasing_staged()
def _count_words(texts: DataFrame, vocabulary: HashArrays) -> tuple[int, int]:
    """Write each token's count and id, and return the total and distinct token counts."""
    spark = texts.sparkSession
    n_shards = vocabulary.n_shards
    staging_uri = ensure_empty_folder(
        spark, create_temporary_folder(spark, "word-shards")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _chunk_texts(batch["text"])
        ):
            hashes, codes, _ = _tokenize(chunk)
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "count": np.bincount(codes)}
            )

    def write_vocabulary_shard(shard: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        shard, words = shard[0].as_py(), group.drop_null()
        hashes, codes = np.unique(
            words["hash"].to_numpy().view(np.uint64), return_inverse=True
        )
        counts = np.bincount(codes, words["count"].to_numpy()).astype(np.int64)
        # Frequent words get small ids, which compress well.
        ids = (
            _FIRST_WORD
            + shard
            + n_shards * np.argsort(np.argsort(-counts, kind="stable"))
        )
        write_shard(staging_uri, shard, hashes, [counts, ids], vocabulary.kept)
        return pa.table({"n_tokens": [counts.sum()], "n_words": [len(counts)]})

    counts = texts.mapInArrow(count_tokens, "hash long, count long").groupBy("hash")
    unsigned_hash = F.pmod(F.col("hash").cast("decimal(21)"), F.expr(f"{1 << 64}BD"))
    shard_id = (unsigned_hash % n_shards).cast("long").alias("shard")
    words = counts.agg(F.sum("count").alias("count"), shard_id)
    all_shards = spark.range(n_shards).toDF("shard")
    shards = words.unionByName(all_shards, allowMissingColumns=True).groupBy("shard")
    sizes = shards.applyInArrow(write_vocabulary_shard, "n_tokens long, n_words long")
    [(n_tokens, n_words)] = _collect_and_release(sizes.groupBy().sum())
    _compact_shards(spark, {staging_uri: vocabulary})
    return n_tokens, n_words


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: HashArrays, exchange: Exchange
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk in (
            chunk for batch in batches for chunk in _chunk_texts(batch["text"])
        ):
            hashes, codes, text_indices = _tokenize(chunk)
            for ids in _iter_padded_chunks(
                vocabulary.find(hashes)[1][codes], text_indices, exchange.n
            ):
                starts = np.flatnonzero(ids[exchange.n - 1 :] != _START)
                columns = [ids[starts + offset] for offset in range(exchange.n)]
                yield from exchange.send(
                    [*columns, np.ones(len(starts), bool)], partition_id
                ).to_batches()

    return texts.mapInArrow(count_ngrams, from_arrow_schema(BLOCKS_SCHEMA))


def _store_ngram_counts(
    blocks: DataFrame,
    shards_uri: str,
    exchange: Exchange,
    lower_exchange: Exchange | None,
) -> DataFrame:
    """Aggregate and write the n-grams of one order, and emit their contributions to the next lower
    order: a continuation count for each suffix and context statistics for each prefix.

    An order's `tallies` are its total count and its counts of counts (1 to 4, and 5+). One row per
    shard accumulates them, lowest order first, and ensures that even an empty shard is written.
    """

    def forward_blocks(blocks: DataFrame, hop: int) -> DataFrame:
        def forward_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            outgoing = exchange.send(exchange.receive(group)[1], key[0].as_py(), hop)
            return pa.concat_tables(
                [outgoing, group.filter(group["planes"].is_null()).cast(BLOCKS_SCHEMA)]
            )

        return blocks.groupBy("shard").applyInArrow(forward_group, blocks.schema)

    def write_ngram_shard(shard: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        shard, n = shard[0].as_py(), exchange.n
        hashes, columns = exchange.receive(group)
        write_shard(shards_uri, shard, hashes, columns[n:])
        *words, counts = (column[columns[n] > 0] for column in columns[: n + 1])
        del columns
        [tallies] = group["tallies"].drop_null().to_pylist()
        order_tallies = [
            counts.sum(),
            *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
        ]
        outgoing = [
            pa.Table.from_pylist(
                [{"shard": shard, "tallies": order_tallies + tallies}], BLOCKS_SCHEMA
            )
        ]
        if lower_exchange:
            ones = np.ones(len(counts), bool)
            zeros = np.zeros(len(counts), bool)
            context_stats = [counts, counts == 1, counts == 2, counts > 2]
            outgoing.append(lower_exchange.send([*words[1:], ones], shard))
            outgoing.append(
                lower_exchange.send([*words[:-1], zeros, *context_stats], shard)
            )
        return pa.concat_tables(outgoing)

    for hop in range(1, len(exchange.strides)):
        blocks = forward_blocks(blocks, hop)
    return blocks.groupBy("shard").applyInArrow(write_ngram_shard, blocks.schema)


def _estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts[:4]):
        y = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = tuple(
            k - (k + 1) * y * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        )
        if min(discounts) > 0:
            return discounts
    return FALLBACK_DISCOUNTS


@releasing_staged()
def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    max_fan_out: int = MAX_FAN_OUT,
) -> LanguageModel:
    """Count all n-grams in the documents and save the model to an empty shared folder.

    `tokens_per_shard` bounds per-task memory; neither it nor `max_fan_out` affects scores. A model
    trained on no documents contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = docs.select(null_to_empty("text").alias("text"))
    uri = ensure_empty_folder(spark, folder)
    tag = uuid4().hex
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    word_shards = max(
        math.ceil(n_bytes / _VOCABULARY_BYTES / tokens_per_shard), n_cores
    )
    vocabulary = _get_vocabulary_table(uri, tag, word_shards)
    n_tokens, n_words = _count_words(texts, vocabulary)

    n_shards = max(math.ceil(n_tokens / tokens_per_shard), n_cores)
    tables = dict(enumerate(_get_ngram_tables(uri, tag, n_shards, order), start=1))
    exchanges = {
        n: Exchange(n, tables[n].width, n_shards, max_fan_out) for n in reversed(tables)
    }
    staging_uri = ensure_empty_folder(
        spark, create_temporary_folder(spark, "ngram-shards")
    )
    blocks = _count_highest_order_ngrams(texts, vocabulary, exchanges[order])
    empty_tallies = F.array().cast("array<long>").alias("tallies")
    all_shards = spark.range(n_shards).select(F.col("id").alias("shard"), empty_tallies)
    blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    for n, exchange in exchanges.items():
        blocks = _store_ngram_counts(
            blocks, f"{staging_uri}/{n}", exchange, exchanges.get(n - 1)
        )

    sums = _collect_and_release(
        blocks.select(F.posexplode("tallies")).groupBy("pos").sum("col")
    )
    _compact_shards(spark, {f"{staging_uri}/{n}": table for n, table in tables.items()})
    tallies = np.array([total for _, total in sorted(sums)]).reshape(order, -1).tolist()
    discounts = [
        _estimate_discounts(counts_of_counts) for _, *counts_of_counts in tallies
    ]
    root = [*tallies[0][:3], sum(tallies[0][3:])]
    model = LanguageModel(
        uri, tag, n_tokens, n_words, word_shards, n_shards, discounts, root
    )
    Location(spark, f"{folder}/{_METADATA_FILE}").write_text(json.dumps(asdict(model)))
    return model


def _compute_log_probabilities(
    model: LanguageModel, tables: list[HashArrays], ids: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token in a chunk from `_iter_padded_chunks`.

    Interpolates from the uniform distribution up to the highest order.
    """
    offset = model.order - 1
    probability = np.full(len(ids) - offset, 1 / (model.n_words + 1))
    hashes, context = np.zeros(len(ids) + 1, np.uint64), np.array(model.root)[:, None]
    for n, (table, discounts) in enumerate(zip(tables, model.discounts)):
        hashes = extend_hash(hashes[1:], ids[: len(ids) - n])
        if n == 0:
            codes, distinct = pd.factorize(hashes)
            ngram_stats = table.find(distinct).take(codes, axis=1)
        else:
            ngram_stats = table.find(hashes)
        count = ngram_stats[0, offset - n :]
        total = context[0]
        discounted = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * n_extensions
            for discount, n_extensions in zip(discounts, context[1:])
        )
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        # The n-gram ending just before a token is that token's context at the next order.
        context = ngram_stats[1:, offset - n - 1 : -1]
    return np.log10(probability[ids[offset:] != _START])


def _build_score_column(model: LanguageModel) -> Column:
    vocabulary = _get_vocabulary_table(model.folder, model.tag, model.word_shards)
    tables = _get_ngram_tables(model.folder, model.tag, model.ngram_shards, model.order)

    def score_chunk(texts: pa.Array) -> pa.Array:
        hashes, codes, text_indices = _tokenize(texts)
        counts, ids = vocabulary.find(hashes)
        unigram_log_probs = np.log10(
            (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
        )
        id_chunks = _iter_padded_chunks(ids[codes], text_indices, model.order)
        log_probs = np.concatenate(
            [_compute_log_probabilities(model, tables, ids) for ids in id_chunks]
        )
        starts = find_run_starts(text_indices)
        sums = {
            "n_tokens": np.bincount(text_indices),
            "n_known": np.add.reduceat(
                (ids != _UNKNOWN)[codes], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(unigram_log_probs[codes], starts),
            "score": np.add.reduceat(log_probs, starts),
        }
        return pa.StructArray.from_arrays(sums.values(), list(sums))

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [score_chunk(chunk) for chunk in _chunk_texts(texts)]
            )

    return score_texts(null_to_empty("text"))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known` (in-vocabulary tokens), `score` (log10 probability), `perplexity`
    and `base_score` (log10 probability under a unigram baseline with add-half smoothing).

    Each row is scored on its full text, so duplicate rows get the same scores and empty input gives
    empty output. Other columns pass through unless their names collide with the added ones.
    """
    scores = _build_score_column(model).alias("scores")
    scored = docs.select(F.struct("*").alias("row"), scores).select("row", "scores.*")
    return unpack_rows(
        scored,
        **{name: F.col(name) for name in scored.columns[1:]},
        perplexity=F.pow(10.0, -F.col("score") / F.col("n_tokens")),
    )
