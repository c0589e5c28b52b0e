"""Test that refreshing a structured catalog matches a full rebuild and preserves existing IDs."""

from collections import Counter

import pytest
from sigatlas.plans.structured_catalog import StructuredCatalog
from sigatlas.search.signatures import search_signatures
from tests.support import (
    declaration,
    function,
    make_records,
)

ID_TABLES = {
    "prototype": "prototype",
    "type": "type_symbol",
    "module": "module_symbol",
    "crate": "crate_symbol",
    "deprecated": "deprecated",
}


def build_id_lookups(catalog):
    """Return a mapping from surrogate ID to natural key for each ID table."""
    type_origins = catalog["type_origin"].collect()
    return {
        "prototype": {
            key: bytes(record) for key, record in catalog["prototype_origin"].collect()
        },
        "type_symbol": {
            row.id: (row.lookup_key, row.parent_key) for row in type_origins
        },
        **{
            name: dict(catalog[name].collect()) for name in list(ID_TABLES.values())[2:]
        },
    }


def resolve_catalog_ids(catalog):
    id_lookups = build_id_lookups(catalog)

    def resolve_value(table, column, value):
        if column == "type_ids":
            return tuple(
                (id_lookups["type_symbol"][item.id], item.item_index) for item in value
            )
        if column == "id" or column.endswith("_id"):
            return id_lookups[
                table if column == "id" else ID_TABLES[column.split("_")[-2]]
            ][value]
        return str(value)

    return {
        name: Counter(
            tuple(resolve_value(name, *cell) for cell in row.asDict().items())
            for row in catalog[name].collect()
        )
        for name in StructuredCatalog.RULES
    }


def test_digest_distinguishes_empty_array_from_null(spark):
    null_members, empty_members = (
        make_records(spark, type_decl=[declaration("()", tuple_members=members)])
        for members in (None, [])
    )
    assert null_members.have_digest(
        null_members.digest()
    ) and not null_members.have_digest(empty_members.digest())
