"""End-to-end tests for the command-line interface."""

import pytest

from sigatlas.cli import main
from tests.support import serialize_records, make_export_file, function, write_tables
from tests.worked_example import FUNCTIONS, REEXPORTS, TYPES


@pytest.fixture
def tables(spark, tmp_path):
    release = make_export_file(
        1, "exp/new/fn_decl.json", serialize_records([function("u8", "zero", [], "u8")])
    )
    records = {"fn_decl": FUNCTIONS, "type_decl": TYPES, "import_map": REEXPORTS}
    return write_tables(tmp_path / "tables", **records, export_files=[release])


def test_build_and_search(tables, tmp_path, capsys):
    main(
        ["build", tables, f"{tmp_path}/catalog", "--kind", "structured", "--no-export"]
    )
    main(
        [
            "search",
            f"{tmp_path}/catalog",
            "--crate=std",
            "--takes=Vec",
            "--returns=Result",
        ]
    )
    output = capsys.readouterr().out
    assert "{Vec, vec, std, [T, A]}" in output and "Debug::show" not in output


def test_recover_corrupt_export_and_search_restored_catalog(tables, tmp_path, capsys):
    export_dir, verified_dir, catalog_dir, restored_dir = (
        f"{tmp_path}/{name}" for name in ("exp", "kept", "full", "copy")
    )
    main(["write", tables, export_dir])
    (tmp_path / "exp/std/import_map.json").write_text("[]")
    (tmp_path / "crates.txt").write_text("std\n\nvanished\n")
    main(["verify", export_dir, verified_dir, "--expect", f"{tmp_path}/crates.txt"])
    report = capsys.readouterr().out
    assert "std/import_map.json" in report and "vanished/fn_decl.json" in report
    assert report.count("lost_file") == 3

    main(
        [
            "build",
            verified_dir,
            catalog_dir,
            "--layout",
            "verified",
            "--kind",
            "structured",
        ]
    )
    main(["restore", f"{catalog_dir}/export", restored_dir])
    main(["search", restored_dir, "--takes=Vec"])
    assert "{Vec, vec, alloc, [T, A]}" in capsys.readouterr().out


def test_run_query_by_name(tables, capsys):
    main(["query", "analytics.api_changes", tables])
    assert "zero" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "analytics.missing", tables])
    assert "invalid choice: 'analytics.missing'" in capsys.readouterr().err
