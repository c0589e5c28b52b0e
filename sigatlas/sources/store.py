"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder of `data/`. The latest versioned manifest in `commits/` maps
each table to its subfolders, so partial output from a failed job is never visible to readers. A
store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sigatlas.concurrency import run_concurrently
from sigatlas.sources.clustering import page_options
from sigatlas.sources.files import Location
from sigatlas.sources.staging import COMPRESSION_OPTIONS

_log = logging.getLogger(__name__)

# Tables that grow by appending are compacted once they have this many parts.
MAX_PARTS = 32


class Store(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the tables published in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._lock = RLock()
        self._manifest = {
            "version": 0,
            "tables": {},
            "notes": {},
            "job": None,
            "drafts": {},
        }
        if latest_version := self._newest_version():
            self._manifest = json.loads(self._manifest_file(latest_version).read_text())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.folder} has no published table {name}")
        return self._read(self._manifest["tables"][name])

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    @property
    def notes(self) -> dict:
        """Small metadata values committed together with the tables."""
        return self._manifest["notes"]

    @property
    def unfinished_job(self) -> str | None:
        """The job that has started but not yet published, if any."""
        return self._manifest["job"]

    def table_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        return self[name] if name in self else self.spark.read.schema(schema).parquet()

    def is_fragmented(self, name: str) -> bool:
        return (
            name in self and len(self._manifest["tables"][name]["parts"]) >= MAX_PARTS
        )

    def update(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        **notes: object,
    ) -> None:
        """Replace some tables, append to others and update `notes` in a single commit."""
        changes = {**(replace or {}), **(append or {})}
        new_entries = run_concurrently(
            self.spark, *(partial(self._write, *item) for item in changes.items())
        )
        tables = dict(self._manifest["tables"])
        for name, entry in zip(changes, new_entries):
            existing_parts = (
                tables[name]["parts"]
                if name in tables and name in (append or {})
                else []
            )
            tables[name] = {**entry, "parts": existing_parts + entry["parts"]}
        self._commit(tables=tables, notes={**self.notes, **notes})

    def begin(self, job: str) -> None:
        """Start a job that writes draft tables incrementally, discarding any previous drafts."""
        self._commit(job=job, drafts={})

    def draft(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Return draft table `name`, building it only if the current job has not yet written it."""
        if name not in self._manifest["drafts"]:
            entry = self._write(name, build_table())
            with self._lock:
                self._commit(drafts={**self._manifest["drafts"], name: entry})
        return self._read(self._manifest["drafts"][name])

    def drafts(self) -> dict[str, DataFrame]:
        """Return the draft tables that the current job has written so far."""
        return {
            name: self._read(entry) for name, entry in self._manifest["drafts"].items()
        }

    def publish(self, names: Iterable[str], **notes: object) -> None:
        """Finish the current job, replacing all published tables with the named drafts."""
        tables = {name: self._manifest["drafts"][name] for name in names}
        self._commit(tables=tables, notes=notes, job=None, drafts={})
        _log.info("published %d tables in %s", len(tables), self.folder)

    def abandon(self) -> None:
        """Abort the current job, leaving the published tables unchanged."""
        self._commit(job=None, drafts={})

    def unused_folders(self) -> list[str]:
        """List data folders that no table or draft references, for a retention job to expire."""
        entries = [
            *self._manifest["tables"].values(),
            *self._manifest["drafts"].values(),
        ]
        referenced = {part for entry in entries for part in entry["parts"]}
        all_parts = Location(self.spark, f"{self.folder}/data").names()
        return [
            f"{self.folder}/data/{part}" for part in sorted(set(all_parts) - referenced)
        ]

    def _write(self, name: str, rows: DataFrame) -> dict:
        part = f"{name}-{uuid4().hex}"
        rows.write.options(**COMPRESSION_OPTIONS, **page_options()).parquet(
            f"{self.folder}/data/{part}"
        )
        _log.info("wrote %s in %s", part, self.folder)
        return {"schema": rows.schema.jsonValue(), "parts": [part]}

    def _read(self, entry: dict) -> DataFrame:
        paths = (f"{self.folder}/data/{part}" for part in entry["parts"])
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/commits/{version:012d}.json")

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search.

        Versions are contiguous, so there is no need to list a long-running stream's many manifests.
        """

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit(self, **changes: object) -> None:
        with self._lock:
            manifest = {
                **self._manifest,
                **changes,
                "version": self._manifest["version"] + 1,
            }
            pending_file = Location(
                self.spark, f"{self.folder}/commits/_pending-{uuid4().hex}"
            )
            pending_file.write_text(json.dumps(manifest))
            pending_file.rename(self._manifest_file(manifest["version"]))
            self._manifest = manifest
