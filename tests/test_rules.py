"""Hand-written edge case tests for the extraction and rendering rules."""

from sigatlas.queries import extraction, flat
from sigatlas.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_rows_equal,
    declaration,
    function,
    make_reexport,
    make_slice_declaration,
    make_tuple_declaration,
    write_tables,
)

UNKNOWN_TYPE_KEY = "????::????***(unknown)***::????***(unknown)***"


def write_facts(data_dir, **tables):
    """Write tables whose rows are given as tuples in schema column order."""
    records_by_table = {
        name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
    return write_tables(data_dir, **records_by_table)


def test_render_prototypes_handles_container_owners_and_reexport_scope(spark, tmp_path):
    nominal_types = map(declaration, ["a::m::X", "b::m::X", "c::m::X", "a::::Y"])
    data_dir = write_tables(
        tmp_path,
        type_decl=[
            *nominal_types,
            make_tuple_declaration("a::m::X", "a::m::X"),
            make_slice_declaration(make_slice_declaration("a::m::X")),
        ],
        import_map=[
            make_reexport("b", "a::m::X", "b::m::X"),
            make_reexport("b", "b::m::X", "c::m::X"),
            make_reexport("c", "a::::Y", "c::Undeclared"),
            make_reexport("defines_no_type", "a::::Y", "b::m::X"),
        ],
        fn_decl=[
            function("(a::m::X, a::m::X)", "pair", generics=["T", "A"]),
            function("[[a::m::X]]", "nested"),
            function("a::::Y", "lost", ["a::Undeclared"], generics=["T"]),
            function(None, "ownerless", ["a::m::X"]),
        ],
    )
    assert_rows_equal(
        flat.render_prototypes(spark, data_dir).select("via_crate", "qual_symbol"),
        (None, "(a::m::<T, A>::X, a::m::X)::pair()"),
        ("b", "(b::m::<T, A>::X, b::m::X)::pair()"),
        (None, "[a::m::[X]]::nested()"),
        (None, "a::::<T>::Y::lost()"),
        ("c", "????::????::<T>::????::lost()"),
    )
