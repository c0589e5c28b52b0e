"""Test data builders and comparison helpers that ignore row order."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sigatlas.queries.definitions import definition_sql
from sigatlas.schemas import DATASETS, TABLE_SCHEMAS
from sigatlas.sources.tables import Records

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def names(key):
    """Parse a simple type path into its lookup key, symbol, module and crate."""
    parts = key.split("::")
    return {
        "lookup_key": key,
        "symbol": parts[-1],
        "module_symbol": "::".join(parts[1:-1]) if len(parts) > 2 else None,
        "crate_symbol": parts[0] if len(parts) > 1 else None,
    }


def declaration(key, crate="lib", **fields):
    decl = {**names(key), **fields}
    return {"src_crate": crate, "lookup_key": decl.pop("lookup_key"), "decl": decl}


def _make_element(item):
    if isinstance(item, str):
        return names(item)
    return {name: {**item, **item["decl"]}[name] for name in names("")}


def make_slice_declaration(item, crate="lib"):
    """Build a slice declaration from its element's type path or declaration."""
    element = _make_element(item)
    fields = {
        **element,
        **{name: f"[{element[name]}]" for name in ("lookup_key", "symbol")},
    }
    return declaration(fields["lookup_key"], crate, **fields, slice_member=[element])


def make_tuple_declaration(*items, crate="lib"):
    """Build a tuple declaration from its elements' type paths or declarations."""
    elements = [_make_element(item) for item in items]
    joined = (
        ", ".join(element[name] for element in elements)
        for name in ("lookup_key", "symbol")
    )
    key, symbol = (f"({text})" for text in joined)
    location = {"module_symbol": None, "crate_symbol": None}
    return declaration(key, crate, symbol=symbol, **location, tuple_members=elements)


def function(
    owner, name, args=(), returns=None, *, generics=None, since=None, crate="lib"
):
    prefix = f"{owner}::" if owner else ""
    suffix = f" -> {returns}" if returns else ""
    return {
        "src_crate": crate,
        "proto": name,
        "proto_qual": f"{prefix}{name}({', '.join(args)}){suffix}",
        "ret_decl": returns and {"lookup_key": returns},
        "args": [
            {"sort_order": n, "lookup_key": key} for n, key in enumerate(args, start=1)
        ],
        "owner": owner and {"lookup_key": owner, "generic_args": generics},
        "deprecated": since,
    }


def serialize_records(records, **json_options):
    stripped = [
        {k: v for k, v in record.items() if k != "src_crate"} for record in records
    ]
    return json.dumps(stripped, **json_options)


def make_export_file(file_id, path, body, day=0):
    return {
        "file_id": file_id,
        "path": path,
        "written_at": START_TIME + timedelta(day),
        "body": body,
    }


def make_request(request_id, arg_phrase=None, return_phrase=None, **fields):
    phrases = {"arg_phrase": arg_phrase, "return_phrase": return_phrase}
    return {"request_id": request_id, "asked_at": START_TIME, **phrases, **fields}


def make_reexport(crate, source, target):
    return {"crate_symbol": crate, "from_type": source, "to_type": target}


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_input_df(spark, name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name].toNullable()
    )


def make_records(spark, fn_decl=(), type_decl=(), import_map=()):
    return Records(
        *(
            make_input_df(spark, *dataset)
            for dataset in zip(DATASETS, (fn_decl, type_decl, import_map))
        )
    )


def write_tables(folder, **rows):
    """Write every registry table as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def evaluate_sql_definition(name, folder, records_prefix=None):
    """Evaluate a SQL definition, optionally over the `<records_prefix>_<dataset>` definitions."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        if records_prefix and table in DATASETS:
            rows = evaluate_sql_definition(f"{records_prefix}_{table}", folder).select(
                TABLE_SCHEMAS[table].names
            )
        else:
            rows = pq.read_table(f"{folder}/{table}.parquet")
        connection.register(table, rows)
    return connection.sql(definition_sql(name)).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def to_multiset(rows):
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return Counter(map(_to_hashable, table.to_pylist()))


def assert_rows_equal(actual_rows, *expected_rows):
    actual = to_multiset(actual_rows)
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)}, missing: {list(expected - actual)}"


def snapshot_file_states(folder):
    """Return the modification time of every path under `folder`, for change detection."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def denormalize_flat_catalog(store):
    """Map each prototype id to its qualified and brief symbols, crates, versions and index entries.

    Foreign keys are resolved to their dimension values.
    """

    def resolve_links(link_table, dimension, id_column, *extra_columns):
        values_by_id = dict(store[dimension].collect())
        entries_by_prototype = {}
        for row in store[link_table].collect():
            value = values_by_id[row[id_column]]
            entry = (
                (value, *(row[name] for name in extra_columns))
                if extra_columns
                else value
            )
            entries_by_prototype.setdefault(row.prototype_id, []).append(entry)
        return entries_by_prototype

    symbols = {
        row.id: (row.qual_symbol, row.brief_symbol)
        for row in store["prototype"].collect()
    }
    lookups = (
        resolve_links("prototype_crate_ref", "crate_symbol", "crate_id"),
        resolve_links("prototype_deprecated_ref", "deprecated", "deprecated_id"),
        resolve_links(
            "prototype_type_ref", "type_symbol", "type_id", "kind", "category"
        ),
    )
    return {
        key: (
            *symbols.get(key, (None, None)),
            *(tuple(sorted(lookup.get(key, ()))) for lookup in lookups),
        )
        for key in set(symbols).union(*lookups)
    }


def collect_scan_metric(rows, metric="numOutputRows"):
    """Execute a DataFrame and sum a Parquet scan metric per table.

    The default metric counts the rows in decoded pages.
    """
    rows.collect()
    totals = Counter()
    pending_plans = [rows._jdf.queryExecution().executedPlan()]
    while pending_plans:
        leaves = pending_plans.pop().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "AdaptiveSparkPlan":
                pending_plans.append(leaf.executedPlan())
            elif leaf.nodeName().endswith("QueryStage"):
                pending_plans.append(leaf.plan())
            elif leaf.nodeName().startswith("Scan parquet"):
                folder = leaf.relation().location().rootPaths().head().getName()
                totals[folder.partition("-")[0]] += leaf.metrics().apply(metric).value()
    return totals
