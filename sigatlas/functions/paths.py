"""Expressions for parsing `crate::module::Symbol` paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values for a missing name, an unresolved type, and types that have no path.
UNKNOWN_NAME = "????"
UNKNOWN_TYPE = "????::????***(unknown)***::????***(unknown)***"
UNRESOLVED_MARKER = "***"
OPAQUE_TYPES = ("{BareFn}", "{DynTrait}", "{ImplTrait}")

SYMBOL_FIELDS = ("symbol", "module_symbol", "crate_symbol")


def split_path(path: Column | str) -> Column:
    """Split a path on `::`, keeping empty segments."""
    return F.split(path, "::")


def last_segment(path: Column | str) -> Column:
    return F.element_at(split_path(path), -1)


def parse_path(path: Column) -> Column:
    """Parse a path into a struct of `lookup_key` (the full path), symbol, module and crate."""
    segments = split_path(path)
    n_segments = F.size(segments)
    return F.struct(
        path.alias("lookup_key"),
        F.element_at(segments, -1).alias("symbol"),
        F.when(
            n_segments > 2, F.array_join(F.slice(segments, 2, n_segments - 2), "::")
        ).alias("module_symbol"),
        F.when(n_segments > 1, segments[0]).alias("crate_symbol"),
    )
