"""Command-line interface: run as `python -m sigatlas COMMAND ...` or through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from sigatlas import queries
from sigatlas.plans.end_to_end import catalog_from_files, catalogs_from_facts
from sigatlas.plans.extract import extract_crate_records
from sigatlas.plans.flat_catalog import FlatCatalog, audit_flat_catalog
from sigatlas.plans.flat_refresh import refresh_flat_catalog
from sigatlas.plans.record_store import RecordStore
from sigatlas.plans.restore import restore_for_search
from sigatlas.plans.structured_catalog import CompactCatalog, StructuredCatalog
from sigatlas.plans.structured_refresh import refresh_structured_catalog
from sigatlas.plans.tree_audit import audit_crate_tree, audited_records
from sigatlas.search.signatures import search_signatures
from sigatlas.session import create_session
from sigatlas.sources.catalog_export import open_catalog
from sigatlas.sources.crate_files import read_file_tree, scan_records, write_records
from sigatlas.sources.store import Store
from sigatlas.sources.tables import Facts, Records, read_table, stream_table
from sigatlas.streaming.records import stream_export_snapshots

Options = argparse.Namespace

_CATALOGS = {
    "flat": FlatCatalog,
    "structured": StructuredCatalog,
    "compact": CompactCatalog,
}
_RECORD_READERS = {
    "tables": Records.read,
    "tree": scan_records,
    "verified": audited_records,
    "store": lambda spark, path: RecordStore(spark, path).records(),
}


def _read_export_files(spark: SparkSession, options: Options) -> DataFrame:
    if options.layout == "tree":
        return read_file_tree(spark, options.source)
    return read_table(spark, options.source, "export_files")


def _read_records(spark: SparkSession, options: Options) -> Records:
    return _RECORD_READERS[options.layout](spark, options.source)


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _extract(spark: SparkSession, options: Options) -> None:
    """Convert compiler facts into per-crate JSON files."""
    job = catalogs_from_facts if options.build else extract_crate_records
    job(Facts.read(spark, options.source), options.target)


def _write(spark: SparkSession, options: Options) -> None:
    """Write records as a tree of crate folders, with a commit record in each."""
    write_records(_read_records(spark, options), options.target)


def _verify(spark: SparkSession, options: Options) -> None:
    """Load the valid datasets from a tree of crate folders, and report the corrupt ones."""
    expected_crates = None
    if options.expect:
        expected_crates = (
            spark.read.text(options.expect).filter("value != ''").toDF("src_crate")
        )
    _save_or_show(
        audit_crate_tree(spark, options.source, options.target, expected_crates)[
            "quarantine"
        ],
        options,
    )


def _build(spark: SparkSession, options: Options) -> None:
    """Build, validate, publish and export a catalogue from records."""
    _CATALOGS[options.kind].build(
        _read_records(spark, options),
        options.target,
        export=options.export,
        resume=options.resume,
    )


def _build_from_files(spark: SparkSession, options: Options) -> None:
    """Build the flat catalogue from raw export files, quarantining unreadable files."""
    catalog_from_files(_read_export_files(spark, options), options.target)


def _seed(spark: SparkSession, options: Options) -> None:
    """Initialize a record store from records."""
    RecordStore(spark, options.target).seed(_read_records(spark, options))


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest raw export files into a record store."""
    RecordStore(spark, options.target).refresh(_read_export_files(spark, options))


def _expire(spark: SparkSession, options: Options) -> None:
    """Remove records superseded by newer files from a record store."""
    RecordStore(spark, options.store).expire()


def _watch(spark: SparkSession, options: Options) -> None:
    """Stream a growing table of export files into a record store."""
    files = stream_table(spark, options.source, "export_files")
    stream_export_snapshots(files, options.target, options.interval).awaitTermination()


def _refresh(spark: SparkSession, options: Options) -> None:
    """Update a published catalogue of any kind to match records, and report what changed."""
    is_flat = "type_view" in Store(spark, options.target)
    refresh = refresh_flat_catalog if is_flat else refresh_structured_catalog
    _save_or_show(refresh(_read_records(spark, options), options.target), options)


def _restore(spark: SparkSession, options: Options) -> None:
    """Restore a structured catalogue's JSON export into a store optimized for search."""
    restore_for_search(spark, options.source, options.target)


def _search(spark: SparkSession, options: Options) -> None:
    """Search a published structured catalogue, or its JSON export."""
    matches = search_signatures(
        open_catalog(spark, options.catalog),
        options.crate,
        options.takes,
        options.takes_in,
        options.returns,
        options.returns_in,
    )
    _save_or_show(matches.orderBy("position"), options)


def _audit(spark: SparkSession, options: Options) -> None:
    """Check the keys, values and referential integrity of a published flat catalogue."""
    _save_or_show(audit_flat_catalog(Store(spark, options.catalog)), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query, such as analytics.api_changes, on a folder of tables."""
    _save_or_show(_discover_queries()[options.name](spark, options.source), options)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query packages, keyed by `package.function`."""
    queries_by_name = {}
    for package_name in (
        entry.name for entry in iter_modules(queries.__path__) if entry.ispkg
    ):
        package = import_module(f"{queries.__name__}.{package_name}")
        for name, function in getmembers(package, isfunction):
            if function.__module__ == package.__name__ and not name.startswith("_"):
                queries_by_name[f"{package_name}.{name}"] = function
    return queries_by_name


def _unused(spark: SparkSession, options: Options) -> None:
    """List the data folders of a catalogue or record store that are no longer needed."""
    for folder in Store(spark, options.store).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sigatlas", description="Catalogues of API signatures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *path_args: str,
        layouts: Sequence[str] = (),
        has_report: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if layouts:
            subparser.add_argument(
                "--layout", choices=layouts, default="tables", help="of the source"
            )
        if has_report:
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write all rows there as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="or else print this many"
            )
        return subparser

    path_args = ("source", "target")
    record_layouts = list(_RECORD_READERS)
    file_layouts = ["tables", "tree"]
    extract = add_command("extract", _extract, *path_args)
    extract.add_argument(
        "--build", action="store_true", help="go on to build both catalogues"
    )
    add_command("write", _write, *path_args, layouts=record_layouts)
    verify = add_command("verify", _verify, *path_args, has_report=True)
    verify.add_argument(
        "--expect", metavar="FILE", help="crates that must be there, one a line"
    )
    build = add_command("build", _build, *path_args, layouts=record_layouts)
    build.add_argument("--kind", choices=_CATALOGS, default="flat")
    build.add_argument(
        "--resume", action="store_true", help="keep a stopped build's tables"
    )
    build.add_argument("--export", action=argparse.BooleanOptionalAction, default=True)
    add_command("build-from-files", _build_from_files, *path_args, layouts=file_layouts)
    add_command("seed", _seed, *path_args, layouts=record_layouts)
    add_command("ingest", _ingest, *path_args, layouts=file_layouts)
    add_command("expire", _expire, "store")
    watch = add_command("watch", _watch, *path_args)
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )
    add_command(
        "refresh", _refresh, *path_args, layouts=record_layouts, has_report=True
    )
    add_command("restore", _restore, *path_args)
    search = add_command("search", _search, "catalog", has_report=True)
    search.add_argument(
        "--crate", help="show types under the paths that this crate publishes"
    )
    for side in ("takes", "returns"):
        search.add_argument(f"--{side}", metavar="TYPE", help="a short type name")
        search.add_argument(
            f"--{side}-in", nargs="+", choices=("slice", "tuple"), default=()
        )
    add_command("audit", _audit, "catalog", has_report=True)
    query = add_command("query", _query, has_report=True)
    query.add_argument("name", choices=_discover_queries(), metavar="name")
    query.add_argument("source")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}"
        for name, query_fn in _discover_queries().items()
    )
    add_command("unused", _unused, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sigatlas").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or create_session(), options)
