"""A four-function sample dataset, small enough to derive both catalogs by hand."""

from tests.support import (
    declaration,
    function,
    make_reexport,
    make_slice_declaration,
    make_tuple_declaration,
)

VEC = "alloc::vec::Vec"
CELL = "core::cell::Cell"
RESULT = "core::result::Result"

FUNCTIONS = [
    function(VEC, "fill", [VEC, "[u8]"], RESULT, generics=["T", "A"]),
    function(CELL, "reset", since="1.10.0"),
    function(
        "core::fmt::Debug", "show", ["core::num::Wrap", "()"], "core::fmt::Result"
    ),
    function("u8", "split", ["u8"], f"(usize, {VEC})", since="1.2.0"),
]

TYPES = [
    make_tuple_declaration(),
    make_tuple_declaration("usize", VEC),
    make_slice_declaration("u8"),
    declaration("core::num::Wrap", alias="Self"),
    *map(declaration, [VEC, CELL, RESULT, "core::fmt::Debug", "core::fmt::Result"]),
    *map(declaration, ["std::Cell", "std::vec::Vec", "u8"]),
]

REEXPORTS = [
    make_reexport("std", VEC, "std::vec::Vec"),
    make_reexport("std", CELL, "std::Cell"),
]
