"""Helpers for starting streaming queries, and an idempotent table sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigatlas.operators.ranking import first_per_key
from sigatlas.sources.staging import releasing_staged
from sigatlas.sources.store import Store


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in `folder`, triggered every `interval` or else `availableNow`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `handler` with each update-mode micro-batch and its ID. A restart may replay a batch."""
    return stream.writeStream.outputMode("update").foreachBatch(
        releasing_staged()(handler)
    )


@dataclass(frozen=True)
class StreamTable:
    """A table sink that commits each micro-batch exactly once.

    Batches are appended, so write cost scales with batch size rather than table size. With a `key`,
    writes are merge-on-read upserts: reads return the latest row per key, or the sum per key if
    `adds` is set.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    adds: bool = False

    def write(self, df: DataFrame, batch_id: int) -> None:
        store = Store(self.spark, self.folder)
        if batch_id <= store.notes.get("batch_id", -1):
            # Already written, but Spark only commits streaming state if the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.update(append={"rows": with_batch_id}, batch_id=batch_id)
        if store.is_fragmented("rows"):
            store.update(replace={"rows": self._latest(store)})

    def read(self) -> DataFrame:
        return self._latest(Store(self.spark, self.folder)).drop("batch_id")

    def _latest(self, store: Store) -> DataFrame:
        df = store.table_or_empty("rows", f"{self.schema}, batch_id bigint")
        if self.adds:
            sums = (
                F.sum(name).alias(name)
                for name in df.drop(*self.key, "batch_id").columns
            )
            return df.groupBy(*self.key).agg(*sums, F.max("batch_id").alias("batch_id"))
        return first_per_key(df, self.key, [-F.col("batch_id")]) if self.key else df
