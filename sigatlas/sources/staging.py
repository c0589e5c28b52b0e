"""Stage intermediate results in the cluster's shared checkpoint folder.

A staged table is plain Parquet. It survives executor loss, supports column pruning for each
consumer, and gives the optimizer an actual size instead of an estimate.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sigatlas.concurrency import run_concurrently
from sigatlas.sources.files import TemporaryFolder

# Sorted paths and signatures are highly repetitive, which the default codec exploits poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_staged_in_block: ContextVar[list[TemporaryFolder]] = ContextVar("staged_in_block")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sigatlas-"))
    return sc.getCheckpointDir()


def unique_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{_checkpoint_root(spark).rstrip('/')}/sigatlas/{prefix}-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared checkpoint folder and return its path.

    It is deleted when the enclosing `releasing_staged` block exits, or else on application exit.
    """
    folder = TemporaryFolder(spark, unique_staging_path(spark, prefix))
    _staged_in_block.get([]).append(folder)
    return str(folder)


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly materialize `rows` in a temporary folder and read them back to truncate lineage.

    See `create_temporary_folder` for the lifetime of the files.
    """
    folder = create_temporary_folder(rows.sparkSession, "staged")
    rows.write.mode("append").options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_compact(rows: DataFrame) -> DataFrame:
    """Stage a large table with zstd compression, trading a little CPU time for much less disk."""
    return stage(rows, **COMPRESSION_OPTIONS)


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(stage, df) for df in tables)
    )


@contextmanager
def releasing_staged() -> Iterator[None]:
    """On exit, delete all data staged inside the block. Also works as a decorator."""
    folders: list[TemporaryFolder] = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def growing_stage(
    spark: SparkSession, *keys: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends rows to a staging table and returns the whole table.

    The table is bucketed by `keys`, so a join on those keys shuffles only the other side. It is
    dropped from the session catalog on exit; its files have the same lifetime as other staged data.
    """
    table_name = f"sigatlas_{uuid4().hex}"
    folder = create_temporary_folder(spark, "bucketed")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def append_rows(rows: DataFrame) -> DataFrame:
        writer = rows.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", "append", path=folder)
        return spark.table(table_name)

    try:
        yield append_rows
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _run_step(
    step: Callable[..., DataFrame], *args: object
) -> tuple[DataFrame, TemporaryFolder]:
    with releasing_staged():
        result = stage(step(*args))
        folder = _staged_in_block.get().pop()
    _staged_in_block.get([]).append(folder)
    return result, folder


def stage_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run `step` and stage its result, then delete any intermediate data it staged."""
    return _run_step(step, *args)[0]


class RollingCheckpoint:
    """Stages the results of successive steps, each of which depends only on the previous one."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Like `stage_step`, but also delete the previous checkpoint afterwards."""
        result, folder = _run_step(step, *args)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result
