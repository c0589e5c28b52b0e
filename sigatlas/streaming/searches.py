"""Streaming jobs that answer and count incoming search requests.

These streams have no watermark, so late requests are never dropped. Each job stores its
checkpoint and table under one `folder` and resumes from it on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigatlas.functions.declarations import element_values
from sigatlas.search.batch import build_answer_index, answer_requests, phrases
from sigatlas.search.index import Tables
from sigatlas.sources.partitioned import PartitionedTable
from sigatlas.sources.staging import stage
from sigatlas.streaming.sinks import StreamTable, foreach_batch, start

_SECONDS_PER_DAY = 86_400


def search_answers(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table that `stream_search_answers` appends to."""
    schema = "request_id bigint, n_matches bigint, n_live bigint, first_match string"
    return StreamTable(spark, folder, schema)


def stream_search_answers(
    requests: DataFrame, catalog: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Index the structured catalog up front, then answer requests, deduplicated by ID."""
    index = PartitionedTable(build_answer_index(catalog), "phrases")
    answers = search_answers(requests.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage(batch_df)
        answers.write(
            answer_requests(index.near(staged.select(phrases())), staged), batch_id
        )

    return start(
        foreach_batch(requests.dropDuplicates(["request_id"]), process_batch),
        folder,
        interval,
    )


def search_demand(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table that `stream_search_demand` upserts into."""
    schema = "day date, kind string, phrase string, n_requests bigint, is_known boolean"
    return StreamTable(spark, folder, schema, ["day", "kind", "phrase"])


def stream_search_demand(
    requests: DataFrame, type_decl: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count requests per phrase and UTC day, and flag phrases that match a known type name."""
    symbols = F.explode(
        F.concat(F.array("decl.symbol"), element_values("symbol"))
    ).alias("symbol")
    known_symbols = PartitionedTable(type_decl.select(symbols).distinct(), "symbol")
    demand = search_demand(requests.sparkSession, folder)

    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("asked_at") / _SECONDS_PER_DAY).cast("int")
    )
    phrase_by_kind = F.create_map(
        F.lit("arg"), "arg_phrase", F.lit("return"), "return_phrase"
    )
    counts = (
        requests.dropDuplicates(["request_id"])
        .select(day.alias("day"), F.explode(phrase_by_kind).alias("kind", "phrase"))
        .filter(F.col("phrase").isNotNull())
        .groupBy("day", "kind", "phrase")
        .agg(F.count("*").alias("n_requests"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        symbols = known_symbols.near(batch_df.select(F.col("phrase").alias("symbol")))
        joined = batch_df.join(symbols, F.col("phrase") == F.col("symbol"), "left")
        flagged = joined.select(
            *batch_df.columns, F.col("symbol").isNotNull().alias("is_known")
        )
        demand.write(flagged, batch_id)

    return start(foreach_batch(counts, process_batch), folder, interval)
