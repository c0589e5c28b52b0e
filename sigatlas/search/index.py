"""Index lookups and data skipping for searches over a stored catalog.

Three index tables are published alongside the catalog tables:

    name_index   the functions that take or return each short type name, clustered by that name
    path_index   every display path of each type, clustered by type
    file_index   the min and max key in each file of the clustered tables, if they are large

The tables that describe functions are clustered by function. Each search step therefore opens
only the files, and decodes only the pages, that can contain keys from the previous step.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.sources.clustering import IdSet

Tables = Mapping[str, DataFrame]

FUNCTION_ID_COLUMNS = {
    "prototype": "id",
    "prototype_owner_ref": "prototype_id",
    "prototype_arg_order_ref": "prototype_id",
    "prototype_return_ref": "prototype_id",
    "prototype_type_ref": "prototype_id",
    "deprecated_prototype_ref": "prototype_id",
}
TYPE_ID_COLUMNS = {"path_index": "type_id"}
FILE_NAME_COLUMN = "_metadata.file_name"


def _prune_files(
    catalog: Tables, table_names: list[str], range_predicate: Column
) -> Tables:
    """Prune the given tables to files whose key range matches, if `file_index` is available."""
    if "file_index" not in catalog:
        return catalog
    matching_files = catalog["file_index"].filter(
        F.col("table_name").isin(table_names) & range_predicate
    )
    file_filter = F.col(FILE_NAME_COLUMN).isin(
        [file for (file,) in matching_files.select("file").collect()]
    )
    return {name: catalog[name].filter(file_filter) for name in table_names}


def find_name_usages(catalog: Tables, name: str) -> DataFrame:
    """Return the `kind`, `category` and `prototype_id` of every usage of a short type name."""
    name_in_range = F.lit(name).between(F.col("first_name"), F.col("last_name"))
    entries = _prune_files(catalog, ["name_index"], name_in_range)["name_index"]
    return entries.filter(F.col("symbol") == name)


def prune_by_id_ranges(
    catalog: Tables, ids: IdSet, id_columns: Mapping[str, str]
) -> Tables:
    """Return the catalog with each table in `id_columns` pruned to the ranges covering `ids`."""
    tables = _prune_files(catalog, list(id_columns), ids.overlap("first_id", "last_id"))
    return ChainMap(
        {name: ids.near(tables[name], column) for name, column in id_columns.items()},
        catalog,
    )
