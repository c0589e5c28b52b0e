"""Queries that apply each operator to a full corpus table. Every query takes a Spark session and
the folder containing the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.llm.alignment import align_tokens, score_links
from sigatlas.llm.collocations import (
    select_top_collocations,
    count_frequent_phrases,
    score_collocations,
)
from sigatlas.llm.credentials import DETECTORS, find_credentials
from sigatlas.llm.decontamination import find_overlaps, measure_contamination
from sigatlas.llm.language_model import score_documents, train_language_model
from sigatlas.llm.packing import assign_batches, split_into_sequences
from sigatlas.llm.quality import judge_quality, learn_quality_rules
from sigatlas.llm.simhash import near_duplicate_groups
from sigatlas.llm.style_tree import build_style_tree, extract_main_text
from sigatlas.llm.subwords import TokenizerFile
from sigatlas.llm.tables import read_corpus_table
from sigatlas.llm.text import is_held_out
from sigatlas.llm.token_counts import count_tokens
from sigatlas.llm.tokenizer import Tokenizer
from sigatlas.llm.toxicity import score_toxicity, train_toxicity_model
from sigatlas.llm.urls import ALLOW, BLOCK, classify_urls, create_rules_table
from sigatlas.llm.warc import (
    describe_records,
    pages_to_chunks,
    read_chunks,
    write_archives,
)
from sigatlas.sources.staging import create_temporary_folder

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, counts, and a digest of the standalone matches.

    An assignment's span covers the full match, from the keyword to the end of the value.
    """
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def build_span(part: Column) -> Column:
        start = F.when(part["kind"] == "assign", part["match_start"]).otherwise(
            part["start"]
        )
        text = F.concat_ws(":", part["kind"], start, part["end"]).alias("text")
        return F.struct(start, F.array_position(kinds, part["kind"]), text)

    def format_spans(parts: Column) -> Column:
        span_strings = F.sort_array(F.transform(parts, build_span))["text"]
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("parts", lambda part: part["kind"] == kind)).cast("long")

    return find_credentials(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(F.filter("parts", lambda part: ~part["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("parts")).alias("spans"),
        F.size(F.filter("parts", lambda part: part["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third from training."""
    docs = _read_texts(spark, folder)
    held_out = is_held_out(folds=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`; unmatched pages are allowed."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_table(spark, URL_RULES)).drop("url")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=3
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages; summarize the matched items."""
    docs = _read_texts(spark, folder)
    overlaps = find_overlaps(docs, read_corpus_table(spark, folder, "benchmark"))
    return measure_contamination(docs, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into token sequences and assign each a length bucket, batch and slot."""
    return assign_batches(
        split_into_sequences(_read_texts(spark, folder), Tokenizer.load())
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from the labels."""
    docs = _read_texts(spark, folder)
    rules = learn_quality_rules(docs, read_corpus_table(spark, folder, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model, holding out a fifth from training."""
    docs = _read_texts(spark, folder)
    held_out = is_held_out(folds=5)
    model = train_language_model(
        docs.filter(~held_out), create_temporary_folder(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, build_style_tree(pages)).drop("html")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and describe each record."""
    chunks = pages_to_chunks(
        read_corpus_table(spark, folder, "pages"), min_revisit_bytes=0
    )
    return describe_records(
        read_chunks(write_archives(chunks, create_temporary_folder(spark, "warc")))
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    phrases = count_frequent_phrases(read_corpus_table(spark, folder, "documents"))
    return select_top_collocations(score_collocations(phrases))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    tokenizers = map(TokenizerFile.read, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    count_cols = ("n_a", "n_b", "n_groups")
    aligned_df = align_tokens(
        _read_texts(spark, folder), *tokenizers, (*count_cols, "links", "notation")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    scored_df = score_links(
        aligned_df.withColumn("groups_sha256", digest).drop("notation")
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _read_texts(spark, folder), TokenizerFile.read(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
