"""Search-only structured catalogues that are never published.

Search results never expose ids, so unlike published ids, these need not be dense or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.declarations import members
from sigatlas.operators import structured
from sigatlas.operators.joins import fits_broadcast, lookup
from sigatlas.operators.records import IDENTITY_COLUMNS
from sigatlas.plans.catalog import shared, table
from sigatlas.plans.structured_catalog import CompactCatalog
from sigatlas.sources.staging import stage
from sigatlas.sources.tables import Records


def _with_unordered_ids(functions: DataFrame) -> DataFrame:
    """Assign unique, unordered ids, which are stable only after the rows are staged."""
    return functions.select(
        F.monotonically_increasing_id().alias("prototype_id"), *IDENTITY_COLUMNS
    )


def _natural_key_dimension(
    links: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Build a dimension table from the distinct natural keys in a link table."""
    return (
        links.select(F.col(id_column).alias("id"))
        .distinct()
        .withColumn(value_column, F.col("id"))
    )


class SearchCatalog(CompactCatalog):
    """Unsorted catalogue of all functions, with natural keys for modules, crates and versions."""

    @shared
    def numbered(self) -> DataFrame:
        return _with_unordered_ids(self.functions)

    @table
    def module_symbol(self) -> DataFrame:
        return _natural_key_dimension(self.type_module_ref, "module_id", "symbol")

    @table
    def crate_symbol(self) -> DataFrame:
        return _natural_key_dimension(self.type_crate_ref, "crate_id", "symbol")

    @table
    def deprecated(self) -> DataFrame:
        return _natural_key_dimension(
            self.deprecated_prototype_ref, "deprecated_id", "since"
        )

    @table
    def deprecated_prototype_ref(self) -> DataFrame:
        links = self.numbered.select(
            "prototype_id", F.col("deprecated").alias("deprecated_id")
        )
        return links.dropna()

    def _location_links(self, name: str, id_column: str) -> DataFrame:
        return self._located_by(name).select(
            F.col("symbol").alias(id_column), "type_id"
        )


class CandidateCatalog(SearchCatalog):
    """Catalogue prefiltered by short argument and return type names; `None` matches any name.

    The names are resolved to lookup keys, which filter the records as they are scanned.
    """

    def __init__(self, records: Records, arg_type: str | None, return_type: str | None):
        super().__init__(records)
        self._arg_type = arg_type
        self._return_type = return_type

    @shared
    def contexts(self) -> DataFrame:
        """Type contexts with a composite (lookup key, parent key) id that sorts like the numeric id."""
        composite_id = F.struct("lookup_key", "parent_key").alias("id")
        return structured.type_contexts(self.declarations).select(composite_id, "*")

    @shared
    def numbered(self) -> DataFrame:
        functions = self.functions
        if self._return_type is not None:
            keys = self._keys_named(self._return_type).toDF("return_key")
            functions = lookup(functions, keys, "return_key", "left_semi")
        if self._arg_type is None:
            return _with_unordered_ids(functions)
        return _filter_by_arg_keys(
            _with_unordered_ids(functions), self._keys_named(self._arg_type)
        )

    def _keys_named(self, name: str) -> DataFrame:
        """Return the lookup keys with this name in any crate; the search resolves conflicts."""
        type_members = self.records.type_decl.select(F.inline(members()))
        return stage(
            type_members.filter(F.col("symbol") == name).select("lookup_key").distinct()
        )


def _filter_by_arg_keys(functions: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter functions with assigned ids to those with at least one argument key in `keys`."""
    if not fits_broadcast(keys):
        functions = stage(functions)
    arguments = functions.withColumn(
        "lookup_key", F.explode(F.array_distinct("arg_keys"))
    )
    # Materialize the nondeterministic ids before any shuffle, as a task retry could change them.
    matching = stage(
        lookup(arguments, keys, "lookup_key", "left_semi").drop("lookup_key")
    )
    return matching.distinct()
