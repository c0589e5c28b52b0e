"""Export a catalog as self-contained JSON array files, and restore it from them.

    <root>/manifest.json                 table names, schemas and the active side
    <root>/<table>/schema.json           the table's schema, for external readers
    <root>/<table>/part-<side>-*.json    the table's rows; every file is a complete array

Successive exports alternate between two file sets, sides `a` and `b`. The manifest switches sides
atomically once the new files are complete, and only then are the old files overwritten with `[]`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigatlas.concurrency import run_concurrently
from sigatlas.functions.text import enclose
from sigatlas.operators.numbering import ROW_BITS
from sigatlas.sources.files import Location
from sigatlas.sources.json_arrays import as_json, write_empty_arrays, write_json_arrays
from sigatlas.sources.staging import releasing_staged, stage_all
from sigatlas.sources.store import Store
from sigatlas.sources.task_files import list_files, shared_folder

# Readers must load an entire array at once, so cap the file size regardless of table size.
ROWS_PER_FILE = 1 << 18
_MANIFEST = "manifest.json"


@releasing_staged()
def export_catalog(
    tables: Mapping[str, DataFrame],
    root: str,
    rows_per_file: int = ROWS_PER_FILE,
    approve: Callable[[], object] = lambda: None,
) -> None:
    """Export stored tables in one job without a shuffle, running `approve` concurrently.

    If either fails, the previous export remains intact.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = shared_folder(spark, root)
    manifest_file = Location(spark, f"{root}/{_MANIFEST}")
    is_rerun = bool(Location(spark, root).names())
    Location(spark, root).make_folder()
    side = (
        "b"
        if manifest_file.exists()
        and json.loads(manifest_file.read_text())["side"] == "a"
        else "a"
    )

    def write_json(path: str, value: object) -> None:
        folder.write(path, lambda stream: stream.write(json.dumps(value).encode()))

    def clear_parts(side_pattern: str, exclude: DataFrame | None = None) -> None:
        is_part = F.col("path").rlike(
            rf"\A[^/]+/part-{side_pattern}-[0-9]+-[0-9]+\.json\z"
        )
        parts = list_files(spark, root).filter(is_part)
        write_empty_arrays(
            parts if exclude is None else parts.join(exclude, "path", "left_anti"), root
        )

    shard_id = _shard_id(rows_per_file)
    json_dfs = (
        df.select(
            enclose(f"{name}/part-{side}-", shard_id, ".json").alias("path"),
            as_json("*"),
        )
        for name, df in tables.items()
    )
    write_parts = partial(write_json_arrays, reduce(DataFrame.union, json_dfs), root)
    try:
        written_files, _ = run_concurrently(spark, write_parts, approve)
    except Exception:
        clear_parts(side)
        raise
    nonempty_tables = (
        written_files.select(F.substring_index("path", "/", 1)).distinct().collect()
    )
    for name in set(tables) - {name for (name,) in nonempty_tables}:
        write_json(f"{name}/part-{side}-0-0.json", [])

    if is_rerun:
        clear_parts(side, written_files)
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    write_json(_MANIFEST, {"side": side, "tables": schemas})
    for name, schema in schemas.items():
        write_json(f"{name}/schema.json", schema)
    if is_rerun:
        clear_parts(f"[^{side}]")


def _shard_id(rows_per_file: int) -> Column:
    """Return the shard ID `<task>-<n>` for rows in the task's nth file."""
    row_in_task = F.monotonically_increasing_id() % (1 << ROW_BITS)
    return F.concat_ws(
        "-", F.spark_partition_id(), F.floor(row_in_task / rows_per_file)
    )


def restore_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read exported tables with their original schemas."""
    manifest_file = Location(spark, f"{root}/{_MANIFEST}")
    if not manifest_file.exists():
        raise FileNotFoundError(f"{root} holds no complete catalogue")
    manifest = json.loads(manifest_file.read_text())

    def restore_table(name: str) -> DataFrame:
        return spark.read.schema(StructType.fromJson(manifest["tables"][name])).json(
            f"{root}/{name}",
            multiLine=True,
            encoding="UTF-8",
            mode="FAILFAST",
            pathGlobFilter=f"part-{manifest['side']}-*.json",
        )

    return {name: restore_table(name) for name in manifest["tables"]}


def open_catalog(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """Open a published catalog or a JSON export. An export is staged so it is parsed only once."""
    if store := Store(spark, folder):
        return store
    restored = restore_catalog(spark, folder)
    return dict(zip(restored, stage_all(*restored.values())))
