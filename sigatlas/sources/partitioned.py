"""A static table optimized for key lookups from many small batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.sources.clustering import MAX_RANGES, page_options, within
from sigatlas.sources.staging import releasing_staged, stage, create_temporary_folder

ROWS_PER_PARTITION = 1 << 20
MAX_PARTS = 1 << 14
MAX_PUSHED_KEYS = 16 * MAX_RANGES
# Keep pages small: hashing scatters a batch's keys, so each key costs a page read.
_ROWS_PER_PAGE = 100
_HASH_BITS = 62


class PartitionedTable:
    """A write-once table, range-partitioned on disk and sorted by the hash of `key`.

    The partition count scales with table size. A hot key's partition is written by multiple tasks.
    """

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        folder = create_temporary_folder(spark, "partitioned")
        self._hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).alias(
            "hash"
        )
        with releasing_staged():
            hashed = stage(rows.select("*", self._hash))
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            n_partitions = min(
                max(hashed.count() // ROWS_PER_PARTITION, shuffle_partitions), MAX_PARTS
            )
            self._width = (1 << _HASH_BITS) // n_partitions + 1
            self._part = F.expr(f"hash DIV {self._width}").alias("part")
            with_partition = hashed.select("*", self._part)
            writer = (
                with_partition.hint("rebalance", "part")
                .sortWithinPartitions("part", "hash")
                .write
            )
            writer = writer.mode("append").options(**page_options(_ROWS_PER_PAGE))
            writer.partitionBy("part").parquet(folder)
        self._rows = spark.read.schema(with_partition.schema).parquet(folder)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`.

        Uses page-level predicate pushdown, or only partition pruning above `MAX_PUSHED_KEYS` keys.
        """
        distinct_hashes = keys.select(self._hash).distinct()
        hashes = sorted(
            value for (value,) in distinct_hashes.limit(MAX_PUSHED_KEYS + 1).collect()
        )
        if len(hashes) > MAX_PUSHED_KEYS:
            partitions = [
                part
                for (part,) in distinct_hashes.select(self._part).distinct().collect()
            ]
            return self._rows.filter(F.col("part").isin(partitions)).drop(
                "part", "hash"
            )
        hash_batches = (
            hashes[i : i + MAX_RANGES] for i in range(0, len(hashes) or 1, MAX_RANGES)
        )
        return reduce(DataFrame.union, map(self._with_hashes, hash_batches)).drop(
            "part", "hash"
        )

    def _with_hashes(self, hashes: list[int]) -> DataFrame:
        partition_filter = F.col("part").isin(
            *{value // self._width for value in hashes}
        )
        return self._rows.filter(partition_filter & within("hash", zip(hashes, hashes)))
