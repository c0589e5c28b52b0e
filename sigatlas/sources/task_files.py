"""Executor-side file listing, reading and writing on a shared file system.

Spark's built-in sources hold the file listing on the driver and skip empty and hidden files, and
its sinks generate their own file names. Tasks use PyArrow directly to avoid these limitations.
"""

from __future__ import annotations

import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sigatlas.sources.files import Location
from sigatlas.sources.staging import stage

Result = TypeVar("Result")

ENTRIES_PER_TASK = 20_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
    }
)


class SharedFolder:
    """A directory at an absolute URI. Paths are relative to it and are not treated as globs."""

    def __init__(self, uri: str):
        self._file_system, base = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._base = base.rstrip("/")

    def entries(self, path: str) -> Iterator[tuple]:
        """List a subdirectory non-recursively, yielding tuples that match `_ENTRY_SCHEMA`."""
        selector = FileSelector(f"{self._base}/{path}".rstrip("/"))
        for entry in self._file_system.get_file_info(selector):
            is_folder = entry.type == FileType.Directory
            yield posixpath.join(
                path, entry.base_name
            ), is_folder, entry.size, entry.mtime

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for sequential reads, decompressing it based on its extension."""
        return self._file_system.open_input_stream(f"{self._base}/{path}")

    def open_seekable(self, path: str) -> pa.NativeFile:
        """Open a file for random access, without decompression."""
        return self._file_system.open_input_file(f"{self._base}/{path}")

    def write(self, path: str, write_fn: Callable[[pa.NativeFile], Result]) -> Result:
        """Write to a temp file, then rename it, so failed or duplicate task attempts are safe."""
        parent_dir = posixpath.dirname(f"{self._base}/{path}")
        temp_path = f"{parent_dir}/_pending-{uuid4().hex}"
        self._file_system.create_dir(parent_dir)
        with self._file_system.open_output_stream(
            temp_path, buffer_size=1 << 16
        ) as stream:
            result = write_fn(stream)
        self._file_system.move(temp_path, f"{self._base}/{path}")
        return result


def shared_folder(spark: SparkSession, path: str) -> SharedFolder:
    return SharedFolder(Location(spark, path).uri())


def ensure_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if needed and return its URI. Raise `FileExistsError` if not empty."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    return folder.uri().rstrip("/")


def list_files(
    spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list files under `root` with their relative `path`, `length` and `written_at`.

    Includes empty and hidden files, except for incomplete writes and Hadoop checksum files. Once a
    task has listed its assigned directories and at least `entries_per_task` entries, its unvisited
    subdirectories are redistributed across tasks in the next iteration.
    """
    folder = shared_folder(spark, root)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, rows = deque(batch["path"].to_pylist()), []
            n_assigned_left, n_listed = len(queue), 0
            while queue and (n_assigned_left > 0 or n_listed < entries_per_task):
                children = list(folder.entries(queue.popleft()))
                queue.extend(path for path, is_folder, *_ in children if is_folder)
                rows += (entry for entry in children if not entry[1])
                n_assigned_left = n_assigned_left - 1
                n_listed = n_listed + len(children)
            rows += ((path, True, None, None) for path in queue)
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_ENTRY_SCHEMA))
            )

    def list_dirs(dirs: DataFrame) -> DataFrame:
        return stage(dirs.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA)))

    entries = latest = list_dirs(
        spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    )
    while not (pending_dirs := latest.where("is_folder").select("path")).isEmpty():
        latest = list_dirs(
            pending_dirs.repartition(spark.sparkContext.defaultParallelism, "path")
        )
        entries = entries.union(latest)
    is_temp_or_crc = F.col("path").rlike(
        r"(\A|/)(_pending-[0-9a-f]{32}|\.[^/]+\.crc)\z"
    )
    return entries.where(~F.col("is_folder") & ~is_temp_or_crc).drop("is_folder")
