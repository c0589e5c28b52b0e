"""Read input tables stored as `<folder>/<name>.parquet` files or folders."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.schemas import TABLE_SCHEMAS

BYTES_PER_BATCH = 8 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The streaming file source accepts a single-file table only if the path is a glob.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


class Records(NamedTuple):
    """The datasets that crates export: functions, the types they use, and re-exports."""

    fn_decl: DataFrame
    type_decl: DataFrame
    import_map: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Records:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    @property
    def spark(self) -> SparkSession:
        return self.fn_decl.sparkSession

    def by_crate(self) -> dict[str, DataFrame]:
        """Return the datasets by name, each with `src_crate` (the exporting crate for re-exports)."""
        datasets = self._asdict()
        if "src_crate" not in self.import_map.columns:
            datasets["import_map"] = self.import_map.withColumn(
                "src_crate", F.col("crate_symbol")
            )
        return datasets

    def digest(self) -> DataFrame:
        """Compute a checksum for each non-empty dataset, independent of row order and source."""

        def hash_rows(name: str, df: DataFrame) -> DataFrame:
            # Hash the JSON, because hashing the fields directly would skip nulls and empty arrays.
            row_hash = F.xxhash64(F.to_json(F.struct(*TABLE_SCHEMAS[name].names))).cast(
                "decimal(20)"
            )
            return df.select(F.lit(name).alias("dataset"), row_hash.alias("hash"))

        row_hashes = reduce(DataFrame.union, map(hash_rows, self._fields, self))
        return row_hashes.groupBy("dataset").agg(F.sum("hash").alias("checksum"))

    def have_digest(self, digest: DataFrame) -> bool:
        return sorted(self.digest().collect()) == sorted(digest.collect())


class Facts(NamedTuple):
    """Facts from a compiler or code indexer about crates that have not been exported yet."""

    fn_facts: DataFrame
    impl_facts: DataFrame
    generic_facts: DataFrame
    slot_facts: DataFrame
    type_facts: DataFrame
    use_facts: DataFrame
    child_facts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Facts:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    @property
    def spark(self) -> SparkSession:
        return self.fn_facts.sparkSession
