"""Test that jobs keep shuffle volume, partition sizes, storage and memory usage bounded."""

import json
import random
from contextlib import suppress
from hashlib import sha256
from pathlib import Path
from string import ascii_letters

import pyarrow as pa
from pyspark.sql import functions as F

from sigatlas.analytics.audits import find_duplicate_source_keys
from sigatlas.learning.features import hash_features
from sigatlas.operators import blocks
from sigatlas.operators.constraints import TableRules, check_constraints
from sigatlas.operators.flat import render_prototypes
from sigatlas.operators.members import reexport_variants
from sigatlas.operators.records import normalize_generics
from sigatlas.operators.structured import link_owners, link_reexports, type_contexts
from sigatlas.operators.types import choose_declarations
from sigatlas.operators.views import declared_views, render_views
from sigatlas.plans import search_layout
from sigatlas.queries import flat, graphs, learning, search
from sigatlas.search import batch, signatures
from sigatlas.sources.json_arrays import read_json_arrays
from sigatlas.sources.staging import stage
from sigatlas.sources.store import Store
from tests.support import (
    assert_rows_equal,
    declaration,
    make_input_df,
    function,
    make_records,
    make_request,
    write_tables,
)

# Incompressible synthetic text, long enough that a codec cannot detect repeated copies of it.
LONG_TEXT = "".join(random.Random(0).choices(ascii_letters, k=70_000))
TYPE_KEYS = [f"a::T{number}" for number in range(12)]
TYPES = list(map(declaration, TYPE_KEYS))
LONG_PROTOTYPE_FUNCTION = {
    **function(TYPE_KEYS[0], "make_it_so", TYPE_KEYS, TYPE_KEYS[1]),
    "proto_qual": LONG_TEXT,
}


def table(spark, schema, *rows):
    return stage(spark.createDataFrame(rows, schema).coalesce(1))


def run(spark, job):
    """Run a job and return its rows and its shuffle size as a multiple of `LONG_TEXT`'s size."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_sizes():
        sizes = {}
        for folder in disk_manager.localDirsString():
            for file in Path(folder).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    before = get_shuffle_sizes()
    rows = job().toArrow()
    return rows, sum(
        size for file, size in get_shuffle_sizes().items() if file not in before
    ) / len(LONG_TEXT)


def test_top_k_search_shuffles_text_only_for_shortest_matches(
    spark, without_broadcasts
):
    links = [(n, 1, kind, "nominal") for n in range(5) for kind in ("arg", "return")]
    link_schema = "prototype_id long, type_id long, kind string, category string"
    prototypes = enumerate(["c", "a", "a", "b", LONG_TEXT])
    catalog = {
        "prototype": table(spark, "id long, qual_symbol string", *prototypes),
        "prototype_type_ref": table(spark, link_schema, *links),
        "prototype_crate_ref": table(spark, "crate_id long, prototype_id long", (1, 0)),
        "type_symbol": table(spark, "id long, symbol string", (1, "T")),
        "crate_symbol": table(spark, "id long, symbol string", (1, "lib")),
    }
    requests = make_input_df(
        spark, "search_requests", [make_request(1, "T"), make_request(2, crate="lib")]
    )
    rows, shuffle_ratio = run(
        spark, lambda: batch.batch_search_top(catalog, requests, k=1)
    )
    assert_rows_equal(rows, (1, 1, "a"), (2, 1, "c"))
    assert shuffle_ratio < 1


def test_role_weighting_does_not_shuffle_role_text(spark, tmp_path):
    folder = write_tables(
        tmp_path, fn_decl=[function(None, LONG_TEXT, TYPE_KEYS)], type_decl=TYPES
    )
    rows, shuffle_ratio = run(spark, lambda: learning.related_types(spark, folder))
    assert rows["shared_role"].to_pylist() == [
        f"arg of functions named {LONG_TEXT}"
    ] * 5 * len(TYPE_KEYS)
    assert shuffle_ratio < 8


def test_missing_key_is_not_shuffled_in_every_iteration(spark, tmp_path):
    chain = [
        function(None, f"f{n}", TYPE_KEYS[:n][-1:], TYPE_KEYS[n]) for n in range(5)
    ]
    uncallable = {**function(None, "g", [LONG_TEXT], TYPE_KEYS[-1]), "proto_qual": "g"}
    folder = write_tables(tmp_path, fn_decl=[*chain, uncallable], type_decl=TYPES)
    rows, shuffle_ratio = run(spark, lambda: graphs.callable_functions(spark, folder))
    callable_rows = (
        ("lib", row["proto_qual"], n, ()) for n, row in enumerate(chain, start=1)
    )
    assert_rows_equal(rows, *callable_rows, ("lib", "g", None, (LONG_TEXT,)))
    assert shuffle_ratio < 6


def test_listing_shuffles_slot_type_names_only_for_sorting(spark, tmp_path):
    functions = [function(None, f"f{n}", ["a::T"], "u8") for n in range(60)]
    types = [declaration("a::T", symbol=LONG_TEXT), declaration("u8")]
    folder = write_tables(tmp_path, fn_decl=functions, type_decl=types)
    rows, shuffle_ratio = run(spark, lambda: search.list_all_signatures(spark, folder))
    assert len(rows) == 60 and shuffle_ratio < 90


def test_adjacent_functions_share_one_rendered_type_lookup(spark, without_broadcasts):
    types = make_input_df(spark, "type_decl", [declaration("T", symbol=LONG_TEXT)])
    views = stage(render_views(declared_views(choose_declarations(types))))
    functions = make_input_df(
        spark, "fn_decl", [function("T", f"f{n}") for n in range(40)]
    )
    rows, shuffle_ratio = run(
        spark, lambda: render_prototypes(normalize_generics(functions), views)
    )
    assert_rows_equal(
        rows.select(["qual_symbol"]), *((f"{LONG_TEXT}::f{n}()",) for n in range(40))
    )
    assert shuffle_ratio < 20


def test_name_index_deduplicates_and_sorts_in_one_shuffle(spark):
    link_schema = "prototype_id long, type_id long, kind string, category string"
    links = [(n, type_id, "arg", "tuple") for n in range(6) for type_id in (1, 2)]
    catalog = {
        "prototype_type_ref": table(spark, link_schema, *links),
        "type_symbol": table(spark, "id long, symbol string", (1, "T"), (2, "T")),
    }
    index = search_layout._name_index(catalog)
    assert (
        "hashpartitioning" not in index._jdf.queryExecution().executedPlan().toString()
    )
    assert index.collect() == [("T", "arg", n, "tuple") for n in range(6)]


def test_key_constraints_are_checked_with_bitmaps(spark):
    duplicates = table(spark, "id long", *zip([None, None, -1, -1, 0, 63, 63, 64]))
    tables = {"t": spark.range(100_000).union(duplicates)}
    rules = {"t": TableRules(("id",))}
    rows, shuffle_ratio = run(spark, lambda: check_constraints(tables, rules))
    assert_rows_equal(rows, ("t", "primary_key", 6), ("t", "not_null", 2))
    assert shuffle_ratio < 1


def test_duplicate_key_audit_shuffles_only_conflicting_signatures(spark):
    duplicates = [function("T", "f"), function("T", "f", since="1.0")]
    records = make_records(spark, [LONG_PROTOTYPE_FUNCTION, *duplicates])
    distinct_functions = stage(normalize_generics(records.fn_decl))
    rows, shuffle_ratio = run(
        spark, lambda: find_duplicate_source_keys(records, distinct_functions)
    )
    assert_rows_equal(rows, ("function_identity", "T::f()", "", 2))
    assert shuffle_ratio < 0.5


def test_draft_tables_are_compressed(spark, tmp_path):
    digests = spark.range(20_000, numPartitions=1).select(
        F.md5(F.bin("id")).alias("text")
    )
    assert Store(spark, tmp_path).draft("texts", lambda: digests).count() == 20_000
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000 * 24
    )


def test_types_without_reexports_are_filtered_before_joins(spark, without_broadcasts):
    contexts = table(
        spark, "lookup_key string, id long", ("a::T", 1), ("b::T", 2), (LONG_TEXT, 3)
    )
    edges = table(spark, "from_type string, to_type string", ("a::T", "b::T"))
    rows, shuffle_ratio = run(spark, lambda: link_reexports(edges, contexts, contexts))
    assert_rows_equal(rows, (1, 2))
    assert shuffle_ratio < 0.5


def test_type_context_names_are_computed_once(spark, without_broadcasts):
    types = make_input_df(spark, "type_decl", [declaration(LONG_TEXT, symbol="T")])
    declarations = stage(choose_declarations(types))
    rows, shuffle_ratio = run(spark, lambda: type_contexts(declarations))
    assert rows["symbol"].to_pylist() == ["T"] and shuffle_ratio < 4.5


def test_signature_is_shuffled_once_per_nested_argument(
    spark, tmp_path, without_broadcasts
):
    folder = write_tables(tmp_path, fn_decl=[LONG_PROTOTYPE_FUNCTION], type_decl=TYPES)
    rows, shuffle_ratio = run(spark, lambda: search.nest_arguments(spark, folder))
    assert len(rows) == len(TYPE_KEYS) and shuffle_ratio < 1.5 * len(TYPE_KEYS)


def test_feature_hashing_does_not_shuffle_key_per_token(spark):
    examples = table(spark, "key string, tokens array<string>", (LONG_TEXT, TYPE_KEYS))
    rows, shuffle_ratio = run(
        spark, lambda: hash_features(examples, "key", 1 << 16).select("key")
    )
    assert_rows_equal(rows, (LONG_TEXT,))
    assert shuffle_ratio < 1.5


def test_slots_without_reexports_are_filtered_before_join(spark, without_broadcasts):
    views = table(
        spark,
        "lookup_key string, via_crate string, n_mapped int",
        (TYPE_KEYS[5], "b", 1),
    )
    functions = normalize_generics(
        make_input_df(spark, "fn_decl", [LONG_PROTOTYPE_FUNCTION])
    )
    rows, shuffle_ratio = run(spark, lambda: reexport_variants(functions, views))
    assert_rows_equal(rows, (LONG_TEXT, "b", 1, False))
    assert shuffle_ratio < 5


def test_search_prunes_unneeded_types_without_broadcasts(spark, without_broadcasts):
    type_refs = table(spark, "type_id long", (1,), (2,), (3,))
    catalog = {
        "type_import_map": table(spark, "from_type_id long, to_type_id long", (1, 2)),
        "type_symbol": table(
            spark, "id long, symbol string", (1, "A"), (2, "B"), (3, "C")
        ),
        "type_module_ref": type_refs,
        "type_crate_ref": type_refs,
    }
    pruned = signatures._prune_type_tables(catalog, type_refs.filter("type_id = 1"))
    assert_rows_equal(pruned["type_symbol"], (1, "A"), (2, "B"))


def test_deprecation_prediction_shuffles_signature_once(spark, tmp_path):
    folder = write_tables(tmp_path, fn_decl=[LONG_PROTOTYPE_FUNCTION])
    _, shuffle_ratio = run(spark, lambda: learning.predict_deprecation(spark, folder))
    assert shuffle_ratio < 1.5


def test_search_partition_count_scales_with_function_count(spark):
    partitioner = batch._function_partitioner({"prototype": spark.range(3_000_000)})
    assert (
        partitioner(spark.range(10).toDF("prototype_id")).rdd.getNumPartitions() == 20
    )


def count_rows_per_partition(df):
    return df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()


def test_highly_compressible_links_are_joined_across_partitions(
    spark, without_broadcasts
):
    functions = spark.range(10_000).selectExpr(
        "id AS prototype_id",
        "string(id % 100) AS owner_key",
        "array('T') AS owner_generics",
    )
    contexts = spark.range(100).selectExpr("string(id) AS lookup_key", "id")
    sizes = count_rows_per_partition(link_owners(functions, contexts))
    assert sum(sizes) == 10_000 and max(sizes) < 7_000


def test_link_join_partitions_stay_small_with_skewed_key(spark, without_broadcasts):
    links = spark.range(200_000).selectExpr(
        "id AS prototype_id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined = blocks.lookup_links(
        links, spark.range(10).toDF("key"), "key", "left", 10_000
    )
    sizes = count_rows_per_partition(joined)
    assert sum(sizes) == 200_000 and len(sizes) == 21 and max(sizes) < 25_000


def test_link_crates_does_not_shuffle_rendered_type_per_slot(spark, tmp_path):
    functions = [function("a::T", f"f{n}") for n in range(40)]
    folder = write_tables(
        tmp_path, fn_decl=functions, type_decl=[declaration("a::T", symbol=LONG_TEXT)]
    )
    rows, shuffle_ratio = run(spark, lambda: flat.link_crates(spark, folder))
    assert_rows_equal(rows, *((row["proto_qual"], None, 1, "a") for row in functions))
    assert shuffle_ratio < 20


def test_functions_are_shuffled_without_exploding_slots(spark, without_broadcasts):
    types = make_input_df(spark, "type_decl", [declaration("T")])
    views = stage(render_views(declared_views(choose_declarations(types))))
    records = [
        {**function("T", f"f{n}", ["T"] * 200), "proto_qual": "f"} for n in range(100)
    ]
    functions = stage(
        normalize_generics(make_input_df(spark, "fn_decl", records)).coalesce(1)
    )
    rows, shuffle_ratio = run(spark, lambda: render_prototypes(functions, views))
    arguments = ", ".join(["T"] * 200)
    assert_rows_equal(
        rows.select(["qual_symbol"]), *((f"T::f{n}({arguments})",) for n in range(100))
    )
    assert shuffle_ratio < 1


def test_file_is_verified_without_loading_it_fully_into_memory(
    spark, tmp_path, monkeypatch
):
    content = json.dumps([{"text": LONG_TEXT}] * 700).encode()
    (tmp_path / "large.json").write_bytes(content)
    file = {
        "path": "large.json",
        "length": len(content),
        "sha256": sha256(content).hexdigest(),
    }
    manifest = pa.Table.from_pylist([file])
    readers = []
    files = spark.createDataFrame(manifest)
    map_in_arrow = type(files).mapInArrow

    def capture_reader(df, reader, schema):
        readers.append(reader)
        return map_in_arrow(df, reader, schema)

    monkeypatch.setattr(type(files), "mapInArrow", capture_reader)
    read_json_arrays(files, str(tmp_path))
    baseline_bytes = pa.total_allocated_bytes()
    batches = readers[0](manifest.to_batches())
    assert all(next(batches)["is_intact"].to_pylist())
    assert pa.total_allocated_bytes() - baseline_bytes < len(content) / 2
