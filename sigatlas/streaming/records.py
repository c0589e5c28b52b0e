"""Streaming jobs that update the record store, signature feed and type index as crates arrive.

These streams have no watermark because files can arrive weeks late and must still be processed.
Each job stores its checkpoint and tables under one `folder` and resumes from it on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigatlas.functions.text import fingerprint
from sigatlas.operators.joins import lookup, prefilter
from sigatlas.operators.records import non_null_slots, normalize_generics
from sigatlas.operators.types import choose_declarations
from sigatlas.operators.views import declared_views, render_views
from sigatlas.plans.record_store import RecordStore
from sigatlas.sources.export_files import loaded_files
from sigatlas.sources.partitioned import PartitionedTable
from sigatlas.sources.staging import stage
from sigatlas.streaming.sinks import StreamTable, foreach_batch, start


def stream_export_snapshots(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming export files into the `RecordStore` at `folder`.

    Idempotent: the store tracks ingested files, so duplicates and replayed batches are no-ops.
    """
    store = RecordStore(files.sparkSession, folder)
    return start(
        foreach_batch(files, lambda batch, _: store.refresh(batch)), folder, interval
    )


def signature_feed(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table that `stream_new_signatures` appends to."""
    return StreamTable(
        spark, folder, "src_crate string, proto_qual string, is_new_crate boolean"
    )


def stream_new_signatures(
    files: DataFrame, fn_decl: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each incoming signature that is not in its crate's stored API, exactly once."""
    join_keys = ["src_crate", "proto_qual"]
    feed = signature_feed(files.sparkSession, folder)
    by_crate = PartitionedTable(fn_decl.select(*join_keys).distinct(), "src_crate")
    signatures = loaded_files(files, "fn_decl").select(
        "src_crate",
        F.explode(F.array_distinct("records.proto_qual")).alias("proto_qual"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = stage(batch_df)
        crates = stage(incoming.select("src_crate").distinct())
        existing = stage(prefilter(by_crate.near(crates), crates))
        flags = existing.select(
            "src_crate", F.lit(False).alias("is_new_crate")
        ).distinct()
        added = incoming.join(existing, join_keys, "left_anti")
        feed.write(
            lookup(added, flags, "src_crate", "left", like=incoming).fillna(True),
            batch_id,
        )

    return start(
        foreach_batch(signatures.dropDuplicates(), process_batch), folder, interval
    )


def type_index(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table that `stream_type_index` maintains."""
    schema = "symbol string, kind string, category string, n_signatures bigint"
    return StreamTable(spark, folder, schema, ["symbol", "kind", "category"], adds=True)


def stream_type_index(
    fn_decl: DataFrame, type_decl: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count distinct signatures per short type name as function records arrive.

    The state holds a signature's slots once per micro-batch they appeared in; duplicates within a
    batch are combined map-side. A batch only increments the counts for (signature, type name)
    pairs not seen in an earlier batch.
    """
    views = render_views(declared_views(choose_declarations(type_decl)))
    entries = views.select("lookup_key", F.inline(F.array_distinct("names")))
    names = PartitionedTable(entries, "lookup_key")
    index = type_index(fn_decl.sparkSession, folder)

    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_time = F.current_timestamp()
    occurrence = F.struct(
        "owner_key", "arg_keys", "return_key", batch_time.alias("seen_at")
    )
    signatures = (
        normalize_generics(fn_decl)
        .select(
            fingerprint("proto_qual").alias("signature"), occurrence.alias("sighting")
        )
        .groupBy("signature")
        .agg(F.collect_set("sighting").alias("sightings"))
        .withColumn("now", batch_time)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = batch_df.select("*", F.inline("sightings"))
        occurrences = occurrences.withColumn("is_new", F.col("seen_at") == F.col("now"))
        slots = stage(
            non_null_slots(occurrences, "signature", "is_new", kinds=("arg", "return"))
        )
        grouped = lookup(slots, names.near(slots), "lookup_key").groupBy(
            "signature", *index.key
        )
        added = grouped.agg(F.bool_and("is_new").alias("is_new")).filter("is_new")
        index.write(
            added.groupBy(*index.key).agg(F.count("*").alias("n_signatures")), batch_id
        )

    return start(foreach_batch(signatures, process_batch), folder, interval)
