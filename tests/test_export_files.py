"""Tests for loading raw export files into a record store, using synthetic valid and malformed JSON."""

import os

import pytest

from sigatlas.operators.records import list_records
from sigatlas.sources.export_files import classify_files, parse_files, scan_files
from tests.support import (
    assert_rows_equal,
    serialize_records,
    make_export_file,
    make_input_df,
    function,
)

RECORD = '{"proto": "f", "proto_qual": "f()", "args": []}'


def make_body_with_field(field_json):
    return f"[{RECORD[:-1]}, {field_json}}}]"


VALID_BODIES = {
    "[]": 0,
    f" \n\t[ {RECORD},\r\n{RECORD} ]\n": 2,
    make_body_with_field('"owner": null, "deprecated": null'): 1,
    make_body_with_field('"line": 7, "extra": {"proto": 5, "corrupt": [1]}'): 1,
    f"[{RECORD}]".replace('"proto"', r'"proto"'): 1,
}
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[null]",
    "[1]",
    "[[]]",
    "[{}]",
    RECORD,
    f"[{RECORD}",
    f"[{RECORD},",
    f"[{RECORD},]",
    f"[{RECORD}]]",
    f"[{RECORD}] trailing",
    f"[{RECORD}], [{RECORD}]",
    f"[{RECORD}], [{RECORD}]]}}",
    f"[{RECORD}]".replace('"', "'"),
    f"[{RECORD}]".replace('"f"', "5"),
    f"[{RECORD}]".replace('"f"', "null"),
    f"[{RECORD}]".replace("[]", "null"),
    f"[{RECORD}]".replace("[]", "[null]"),
    f"[{RECORD}]".replace("[]", '[{"sort_order": "1", "lookup_key": "u8"}]'),
    f"[{RECORD}]".replace("[]", '[{"sort_order": 1}]'),
    make_body_with_field('"deprecated": 1.2'),
    make_body_with_field('"deprecated": ["1.2.0"]'),
    make_body_with_field('"owner": "u8"'),
    make_body_with_field('"owner": {}'),
    make_body_with_field('"owner": {"lookup_key": "u8", "generic_args": "T"}'),
    make_body_with_field('"owner": {"lookup_key": "u8", "generic_args": [true]}'),
]


def release(file_id, crate, *names, day=0):
    body = serialize_records(function(None, name) for name in names)
    return make_export_file(file_id, f"exp/{crate}/fn_decl.json", body, day)


def get_active_signatures(store):
    return list_records(store.records(), "file_id").select(
        "src_crate", "record_key", "file_id"
    )


def test_files_are_fully_loaded_or_quarantined(spark):
    bodies = [*VALID_BODIES, *MALFORMED_BODIES]
    files = [
        make_export_file(n, "exp/a/fn_decl.json", body) for n, body in enumerate(bodies)
    ]
    parsed = parse_files(
        classify_files(make_input_df(spark, "export_files", files))
    ).collect()
    assert {
        row.body: (row.status, row.n_records, bool(row.reason)) for row in parsed
    } == {
        **{body: ("loaded", count, False) for body, count in VALID_BODIES.items()},
        **dict.fromkeys(MALFORMED_BODIES, ("quarantined", None, True)),
    }


def test_crate_and_dataset_are_parsed_from_path(spark):
    expected = [
        ("exp/retry/a/type_decl.json", "a", "type_decl"),
        ("/import_map.json", "", "import_map"),
        ("fn_decl.json", None, None),
        ("exp/a/FN_DECL.JSON", "a", None),
        ("exp/a/fn_decl.json\n", "a", None),
        ("exp/a/fn_decl.json/", "fn_decl.json", None),
    ]
    files_df = make_input_df(
        spark,
        "export_files",
        [make_export_file(0, path, "[]") for path, *_ in expected],
    )
    assert_rows_equal(
        classify_files(files_df).select("path", "src_crate", "dataset"), *expected
    )


def test_json_escapes_are_decoded(spark):
    name = 'q"\\\n𝒜é'
    records_df = scan_files(
        make_input_df(spark, "export_files", [release(1, "a", name, "")] * 2), "fn_decl"
    )
    assert_rows_equal(records_df.select("record_no", "proto"), (1, name), (2, ""))
