"""Read and write files that each contain one JSON array, at paths derived from the data.

Spark's built-in writer produces JSON Lines with generated file names, which consumers of crate
folders and catalog exports cannot read, and its reader cannot split an array. Here Spark
serializes, partitions and parses the records, while tasks stream the bytes to and from the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sigatlas.operators.joins import lookup
from sigatlas.sources.array_ranges import item_ranges, split_array
from sigatlas.sources.staging import stage
from sigatlas.sources.task_files import shared_folder

BYTES_PER_CHUNK = 1 << 20
CHUNKS_PER_RANGE = 16
_BYTES_PER_BATCH = 8 << 20
_RECORDS_PER_WRITE = 512
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "n_records": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {"piece": pa.int64(), "body": pa.binary(), "is_intact": pa.bool_()}
)


def as_json(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object in a column named `json`, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("json")


def write_json_arrays(lines: DataFrame, root: str) -> DataFrame:
    """Write the `json` records of each `path` as one array, and return each path written with its
    `n_records`, `length` and `sha256`.

    Rows with the same path must be contiguous within one partition. An empty `json` value adds no
    record but ensures that the file exists. Tasks can safely be retried or run twice.
    """
    folder = shared_folder(lines.sparkSession, root)

    def split_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for path, (start, end) in zip(runs.values.to_pylist(), bounds):
                for offset in range(start, end, _RECORDS_PER_WRITE):
                    records = batch["json"][
                        offset : min(offset + _RECORDS_PER_WRITE, end)
                    ]
                    yield path, records.filter(pc.not_equal(records, ""))

    def concat_records(records: pa.Array) -> pa.Buffer:
        list_array = pa.ListArray.from_arrays([0, len(records)], records)
        return pc.binary_join(list_array, pa.scalar(",\n", records.type))[0].as_buffer()

    def write_array(
        runs: Iterable[tuple[str, pa.Array]], stream: pa.NativeFile
    ) -> tuple[int, int, str]:
        digest, n_records = sha256(), 0

        def hash_and_write(*chunks: bytes | pa.Buffer) -> None:
            for chunk in chunks:
                digest.update(chunk)
                stream.write(chunk)

        hash_and_write(b"[")
        for records in (run for _, run in runs if len(run)):
            hash_and_write(b",\n" if n_records else b"", concat_records(records))
            n_records += len(records)
        hash_and_write(b"]\n")
        return n_records, stream.tell(), digest.hexdigest()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_by_path = groupby(split_by_path(batches), key=lambda run: run[0])
        results = [
            (path, *folder.write(path, partial(write_array, runs)))
            for path, runs in runs_by_path
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(_WRITE_RESULT_SCHEMA))
        )

    return stage(
        lines.select("path", "json").mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )


def shuffle_and_write_json_arrays(lines: DataFrame, root: str) -> DataFrame:
    """Like `write_json_arrays`, but accept rows in any order and sort the records in each file."""
    return write_json_arrays(
        lines.repartition("path").sortWithinPartitions("path", "json"), root
    )


def write_empty_arrays(paths: DataFrame, root: str) -> None:
    """Write `[]` to each `path`, for example to clear stale shards after a smaller rewrite."""
    write_json_arrays(
        paths.select("path").distinct().withColumn("json", F.lit("")), root
    )


def read_json_arrays(
    files: DataFrame, root: str, chunk_bytes: int = BYTES_PER_CHUNK
) -> DataFrame:
    """Read the array at each `path` as one row per chunk, adding `piece`, `body` and `is_intact`.

    A file `is_intact` if it matches the row's `length` and, unless null, its `sha256`. The checksum
    is verified over the whole file before any chunk is emitted. A row with a `start` and `end` from
    `split_into_ranges` reads only that byte range. An empty file yields one empty chunk. `body` is
    null for chunks that are not valid UTF-8, and for rows with a null `length`, whose files are
    not opened.
    """
    folder = shared_folder(files.sparkSession, root)
    metadata_cols = [
        name
        for name in ("path", "length", "sha256", "start", "end")
        if name in files.columns
    ]

    def read_chunks(file_info: dict) -> Iterator[tuple[int, bytes | None, bool]]:
        if file_info["length"] is None:
            yield 0, None, False
            return
        start = file_info.get("start") or 0
        end = file_info.get("end")
        with folder.open_seekable(file_info["path"]) as file:
            is_intact = file.size() == file_info["length"]
            if file_info.get("sha256"):
                digest = sha256()
                content = file.get_stream(0, file_info["length"])
                while chunk := content.read(BYTES_PER_CHUNK):
                    digest.update(chunk)
                is_intact &= digest.hexdigest() == file_info["sha256"]
            stream = file.get_stream(start, (end or file_info["length"]) - start)
            bodies = split_array(
                stream, chunk_bytes, b"[" if start else b"", b"]" if end else b""
            )
            yield from (
                (chunk_id, body, is_intact)
                for chunk_id, body in enumerate(bodies, start)
            )

    def build_batch(file_batch: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = map(list, zip(*chunks))
        schema = pa.schema([*file_batch.schema, *_CHUNK_SCHEMA])
        return pa.record_batch(file_batch.take(row_indices).columns + columns, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            chunks, buffered_bytes = [], 0
            for row_index, file_info in enumerate(
                file_batch.select(metadata_cols).to_pylist()
            ):
                for chunk_id, body, is_intact in read_chunks(file_info):
                    chunks.append((row_index, chunk_id, body, is_intact))
                    if (
                        buffered_bytes := buffered_bytes + len(body or b"")
                    ) >= _BYTES_PER_BATCH:
                        yield build_batch(file_batch, chunks)
                        chunks, buffered_bytes = [], 0
            if chunks:
                yield build_batch(file_batch, chunks)

    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = files.repartition(
        n_partitions, *(name for name in ("path", "start") if name in metadata_cols)
    )
    schema = StructType([*files.schema, *from_arrow_schema(_CHUNK_SCHEMA)]).toNullable()
    chunks = repartitioned.mapInArrow(read_partition, schema).drop("start", "end")
    return chunks.withColumn("body", F.try_validate_utf8(F.col("body").cast("string")))


def split_into_ranges(
    files: DataFrame, root: str, chunk_bytes: int = BYTES_PER_CHUNK
) -> DataFrame:
    """Expand each large file into one row per byte range, so tasks can read it in parallel.

    Files with a `sha256` are not split: the checksum can only come from the writer, which has
    already limited the file size.
    """
    range_bytes = CHUNKS_PER_RANGE * chunk_bytes
    large_files = files.where(
        F.col("sha256").isNull() & (F.col("length") > 2 * range_bytes)
    )
    if large_files.isEmpty():
        return files
    return lookup(
        files, stage(item_ranges(large_files, root, range_bytes)), "path", "left"
    )
