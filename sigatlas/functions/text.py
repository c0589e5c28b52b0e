"""String expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enclose(prefix: str, text: Column | str, suffix: str) -> Column:
    """Wrap `text` in a literal prefix and suffix; return null if `text` is null."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def format_generics(names: Column | str, separator: str) -> Column:
    """Format generic parameter names as `<A, B>`; return null if there are none."""
    return F.when(F.size(names) > 0, enclose("<", F.array_join(names, separator), ">"))


def format_signature(
    owner: Column, name: Column, arguments: Column, return_type: Column
) -> Column:
    """Format as `owner::name(a, b) -> return_type`, omitting a null owner or return type."""
    call = F.concat(
        F.concat_ws("::", owner, name), enclose("(", F.concat_ws(", ", arguments), ")")
    )
    return F.concat_ws(" -> ", call, return_type)


def split_function_name(proto: Column | str) -> Column:
    """Split a snake-case function name into words, dropping its generics."""
    return F.array_remove(F.split(F.substring_index(proto, "<", 1), "_"), "")


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit digest to replace long values in shuffles and streaming state."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))
