"""Column expressions for text and text spans.

A span is a struct of zero-based offsets: an inclusive `start` and an exclusive `end`.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.llm.rows import unpack_rows


def null_to_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def to_utf8_bytes(column: Column | str) -> Column:
    """Cast text to bytes (empty if null). Python splits and lowercases bytes by ASCII rules."""
    return null_to_empty(column).cast("binary")


def ascii_lower(column: Column | str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def is_held_out(folds: int) -> Column:
    """Return whether the document is in the holdout fold, one of `folds` hash-based splits."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False)
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after `spans` in a sequence of the given length.
    Spans may overlap and need not be sorted. Only the first and last gaps can be empty.
    """
    # With starts and ends sorted independently, a gap exists iff an end precedes the next start.
    candidates = F.zip_with(
        F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])),
        F.concat(F.sort_array(spans["start"]), F.array(length)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        candidates,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )


def replace_spans(segments: Column, spans: Column, replacement: str) -> Column:
    """Concatenate `segments`, substituting `replacement` for each contiguous run `spans` cover."""
    remaining = F.transform(
        gaps_between(spans, F.size(segments)),
        lambda gap: F.array_join(
            F.slice(segments, gap["start"] + 1, gap["end"] - gap["start"]), ""
        ),
    )
    return F.when(segments.isNotNull(), F.array_join(remaining, replacement))


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack documents, updating `text` and `n_chars` (if present) where the new text is non-null."""
    edited = packed.select("row", text.alias("edited"))
    columns = {"text": F.coalesce("edited", "row.text")}
    row_schema = packed.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = F.length("edited").cast(row_schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(n_chars, "row.n_chars")
    return unpack_rows(edited, **columns)
