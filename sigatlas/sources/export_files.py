"""Read raw export files: JSON arrays that may be late, duplicated, truncated or missing.

Each file is a row of `file_id`, `path`, `written_at` and `body`. It contains one complete dataset
for one crate and is never partially loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sigatlas.functions.text import enclose
from sigatlas.operators.ranking import top_k
from sigatlas.schemas import DATASETS, RECORD_SCHEMAS

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A random token that should never occur in an input file; see `_parse_body`.
_SENTINEL = f"seal_{uuid4().hex}"


def classify_files(files: DataFrame) -> DataFrame:
    """Derive `src_crate` and `dataset` from the path. Unrecognized files get a null `dataset`."""
    path_parts = F.split("path", "/")
    crate = F.try_element_at(path_parts, F.lit(-2))
    file_name = F.when(crate.isNotNull(), F.element_at(path_parts, -1))
    dataset = F.coalesce(
        *(F.when(file_name == f"{dataset}.json", dataset) for dataset in DATASETS)
    )
    return files.withColumns({"src_crate": crate, "dataset": dataset})


def parse_files(
    classified: DataFrame,
    datasets: Sequence[str] = DATASETS,
    strict_strings: bool = True,
) -> DataFrame:
    """Parse batch or streaming files, adding `status`, `n_records` and a quarantine `reason`.

    A loaded file has its typed records in the column named after its dataset. `strict_strings` is
    expensive; when it is disabled, non-string values in string fields are coerced to strings.
    """
    read_schemas = {
        name: (
            _strings_to_variants(RECORD_SCHEMAS[name])
            if strict_strings
            else RECORD_SCHEMAS[name]
        )
        for name in datasets
    }
    dataset = F.col("dataset")
    parsed_cols = (
        F.when(dataset == name, _parse_body(read_schemas[name])).alias(name)
        for name in read_schemas
    )
    validation_cols = (
        _validate_records(name, read_schemas[name]).alias(f"{name}_verdict")
        for name in read_schemas
    )
    validated = _with_columns_once(
        _with_columns_once(classified, *parsed_cols), *validation_cols
    )

    reason = F.coalesce(*(f"{name}_verdict.reason" for name in datasets))
    records = {name: F.col(f"{name}_verdict.records") for name in datasets}
    record_counts = (
        F.when(array.isNotNull(), F.size(array)) for array in records.values()
    )
    status = (
        F.when(dataset.isNull(), "ignored")
        .when(reason.isNull(), "loaded")
        .otherwise("quarantined")
    )
    return validated.select(
        *classified.columns,
        status.alias("status"),
        reason.alias("reason"),
        F.coalesce(*record_counts).cast("bigint").alias("n_records"),
        *(array.alias(name) for name, array in records.items()),
    )


def loaded_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid files with their `records`. Only batch input is deduplicated."""
    candidates = classify_files(files).filter(F.col("dataset") == dataset)
    if not files.isStreaming:
        candidates = candidates.dropDuplicates(["file_id"])
    loaded = parse_files(candidates, [dataset]).filter(F.col("status") == "loaded")
    return loaded.select(
        "file_id", "src_crate", "written_at", F.col(dataset).alias("records")
    )


def latest_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return each crate's latest valid file for a dataset."""
    newest_first = [F.desc("written_at"), F.desc("file_id")]
    return top_k(loaded_files(files, dataset), ["src_crate"], newest_first, 1).drop(
        "rank"
    )


def scan_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return all records from a dataset's valid files, with a 1-based `record_no` per file."""
    records = loaded_files(files, dataset).select(
        "file_id", "src_crate", F.posexplode("records").alias("place", "record")
    )
    return records.select(
        "file_id", (F.col("place") + 1).alias("record_no"), "src_crate", "record.*"
    )


def _with_columns_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns through a generator so downstream filters do not recompute them."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _parse_body(schema: StructType) -> Column:
    """Parse `body`, exposing malformed input that Spark's lenient JSON parser would accept.

    The parser accepts a single object as an array and ignores trailing text. The body is therefore
    wrapped in an array ending with a sentinel, found only if the body is one complete JSON value.
    """
    wrapped_body = enclose(
        f'{{"{_SENTINEL}":[', "body", f',[{{"{schema[0].name}":"{_SENTINEL}"}}]]}}'
    )
    envelope_schema = StructType().add(
        _SENTINEL, ArrayType(ArrayType(schema.toNullable()))
    )
    return F.from_json(
        wrapped_body, envelope_schema.add("corrupt", StringType()), _STRICT_JSON
    )


def _validate_records(dataset: str, read_schema: StructType) -> Column:
    """Validate a parsed body and return a struct with its `records` or a rejection `reason`."""
    schema = ArrayType(RECORD_SCHEMAS[dataset], containsNull=False)
    arrays = F.col(dataset)[_SENTINEL]
    sentinel = F.get(F.get(arrays, 1), 0)[RECORD_SCHEMAS[dataset][0].name].cast(
        "string"
    )
    is_complete = (F.size(arrays) == 2) & (sentinel == _SENTINEL)
    records = F.get(arrays, 0)
    matches_schema = _conforms_to_schema(
        records, ArrayType(read_schema, containsNull=False), nullable=False
    )
    is_valid = is_complete & F.col(dataset)["corrupt"].isNull() & matches_schema
    reason = (
        F.when(F.col("body").isNull(), "no readable body")
        .when(~F.col("body").rlike(r"\S"), "empty body")
        .when(is_complete, f"a record does not fit the {dataset} schema")
        .otherwise("not one complete JSON array of objects")
    )

    def build_result(reason: Column, records: Column) -> Column:
        return F.struct(
            reason.cast("string").alias("reason"),
            records.cast(schema.simpleString()).alias("records"),
        )

    return F.when(is_valid, build_result(F.lit(None), records)).when(
        F.col("dataset") == dataset, build_result(reason, F.lit(None))
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, so the parser cannot coerce to string."""
    if isinstance(data_type, StructType):
        fields = (
            StructField(
                field.name, _strings_to_variants(field.dataType), field.nullable
            )
            for field in data_type
        )
        return StructType(list(fields))
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _strings_to_variants(data_type.elementType), data_type.containsNull
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _conforms_to_schema(value: Column, data_type: DataType, nullable: bool) -> Column:
    """Recursively check that variant fields hold strings and that required values are not null."""
    if isinstance(data_type, StructType):
        field_checks = (
            _conforms_to_schema(value[field.name], field.dataType, field.nullable)
            for field in data_type
        )
        is_valid = reduce(and_, field_checks)
    elif isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        item_nullable = data_type.containsNull
        is_valid = F.forall(
            value, lambda item: _conforms_to_schema(item, item_type, item_nullable)
        )
    elif isinstance(data_type, VariantType):
        is_valid = F.schema_of_variant(value).isin(
            ["STRING", "VOID"] if nullable else ["STRING"]
        )
    else:
        is_valid = F.lit(True)
    return value.isNull() | is_valid if nullable else value.isNotNull() & is_valid
