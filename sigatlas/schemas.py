"""Explicit schemas for all of the library's inputs.

Schemas are never inferred: optional fields are omitted from the JSON files, so the inferred
schema would vary from one set of files to another.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _required(name: str, data_type: DataType = _TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType = _TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _array_of(element_type: DataType) -> ArrayType:
    return ArrayType(element_type, containsNull=False)


_SLOT = _struct(_required("lookup_key"), _optional("generic_args", _array_of(_TEXT)))
_NAME_FIELDS = (
    _required("symbol"),
    _optional("module_symbol"),
    _optional("crate_symbol"),
)
_ELEMENT = _struct(_required("lookup_key"), *_NAME_FIELDS)

# Schema of one JSON array element in each of a crate's three files.
RECORD_SCHEMAS = {
    "fn_decl": _struct(
        _required("proto"),
        _required("proto_qual"),
        _optional("ret_decl", _SLOT),
        _required(
            "args", _array_of(_struct(_required("sort_order", IntegerType()), *_SLOT))
        ),
        _optional("owner", _SLOT),
        _optional("deprecated"),
    ),
    "type_decl": _struct(
        _required("lookup_key"),
        _required(
            "decl",
            _struct(
                *_NAME_FIELDS,
                _optional("slice_member", _array_of(_ELEMENT)),
                _optional("tuple_members", _array_of(_ELEMENT)),
                _optional("alias"),
                _optional("deprecated"),
            ),
        ),
    ),
    "import_map": _struct(
        _required("crate_symbol"), _required("from_type"), _required("to_type")
    ),
}

DATASETS = tuple(RECORD_SCHEMAS)

TABLE_SCHEMAS = {
    "fn_decl": _struct(_required("src_crate"), *RECORD_SCHEMAS["fn_decl"]),
    "type_decl": _struct(_required("src_crate"), *RECORD_SCHEMAS["type_decl"]),
    "import_map": RECORD_SCHEMAS["import_map"],
    "export_files": _struct(
        _required("file_id", LongType()),
        _required("path"),
        _required("written_at", TimestampType()),
        _optional("body"),
    ),
    "search_requests": _struct(
        _required("request_id", LongType()),
        _required("asked_at", TimestampType()),
        _optional("crate"),
        _optional("arg_phrase"),
        _optional("arg_cat1"),
        _optional("arg_cat2"),
        _optional("return_phrase"),
        _optional("ret_cat1"),
        _optional("ret_cat2"),
    ),
    "fn_facts": _struct(
        _required("fn_id", LongType()),
        _required("crate"),
        _required("item_kind"),
        _required("name"),
        _optional("impl_id", LongType()),
        _optional("module_ref_id", LongType()),
        _optional("since"),
    ),
    "impl_facts": _struct(
        _required("impl_id", LongType()),
        _optional("trait_ref_id", LongType()),
        _optional("self_ref_id", LongType()),
        _optional("since"),
    ),
    "slot_facts": _struct(
        _required("fn_id", LongType()),
        _required("kind"),
        _required("pos", IntegerType()),
        _optional("ref_id", LongType()),
    ),
    "type_facts": _struct(
        _required("ref_id", LongType()),
        _required("shape"),
        _required("pos", IntegerType()),
        _optional("path"),
        _optional("since"),
    ),
    "generic_facts": _struct(
        _required("scope_id", LongType()),
        _required("scope"),
        _required("pos", IntegerType()),
        _required("name"),
        _required("param_kind"),
    ),
    "use_facts": _struct(
        _required("use_seq", LongType()),
        _required("crate"),
        _optional("module_path"),
        _required("is_public", BooleanType()),
        _optional("attr_values", ArrayType(_TEXT)),
        _required("is_glob", BooleanType()),
        _optional("target_kind"),
        _optional("target_path"),
    ),
    "child_facts": _struct(
        _required("parent_path"),
        _required("child_seq", LongType()),
        _required("is_public", BooleanType()),
        _required("child_kind"),
        _required("child_path"),
    ),
}
