"""The structured catalogue: signatures as type ids, with re-exports resolved at search time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigatlas.functions.declarations import CATEGORIES
from sigatlas.functions.paths import SYMBOL_FIELDS
from sigatlas.operators import structured
from sigatlas.operators.constraints import TableRules
from sigatlas.operators.joins import fits_broadcast
from sigatlas.operators.numbering import to_dense_ids, dictionaries
from sigatlas.operators.types import choose_declarations, known_types
from sigatlas.plans.catalog import Catalog, once, shared, table, replace_with_id
from sigatlas.plans.search_layout import write_draft_indexes, cluster_for_search
from sigatlas.search.signatures import lookup_deprecation
from sigatlas.sources.staging import stage


class StructuredCatalog(Catalog):
    """Catalogue of thirteen tables derived from functions and type contexts with assigned ids."""

    RULES = {
        "prototype": TableRules(("id",)),
        "type_symbol": TableRules(("id",)),
        "module_symbol": TableRules(("id",)),
        "crate_symbol": TableRules(("id",)),
        "deprecated": TableRules(("id",)),
        "type_module_ref": TableRules(("module_id", "type_id")),
        "type_crate_ref": TableRules(("crate_id", "type_id")),
        "type_import_map": TableRules(("from_type_id", "to_type_id")),
        "prototype_owner_ref": TableRules(("owner_type_id", "prototype_id")),
        "prototype_arg_order_ref": TableRules(
            ("prototype_id", "sort_order"), {"category": CATEGORIES}
        ),
        "prototype_return_ref": TableRules(("prototype_id",), {"category": CATEGORIES}),
        "prototype_type_ref": TableRules(
            ("prototype_id", "type_id", "kind", "category"),
            {"kind": ("arg", "return"), "category": CATEGORIES},
        ),
        "deprecated_prototype_ref": TableRules(("prototype_id", "deprecated_id")),
    }
    BOOKKEEPING = ("prototype_origin", "type_origin")
    is_compact = False

    @shared
    def ordered(self) -> DataFrame:
        return structured.order_prototypes(self.functions)

    @once
    def numbered(self) -> DataFrame:
        """Function records with dense ids, which are stable once `ordered` is materialized."""
        return to_dense_ids(self.ordered, "prototype_id")

    @once
    def declarations(self) -> DataFrame:
        return stage(choose_declarations(self.records.type_decl))

    @once
    def contexts(self) -> DataFrame:
        return structured.contextual_types(self.declarations)

    @once
    def dimensions(self) -> dict[str, DataFrame]:
        return dictionaries(**self._dimension_values())

    @once
    def link_targets(self) -> DataFrame:
        """Type contexts referenced by owners, index entries and re-exports."""
        if self.is_compact:
            grouped_contexts = self.contexts.groupBy("lookup_key", "category")
            return stage(grouped_contexts.agg(F.min("id").alias("id")))
        return self.contexts

    @shared
    def type_lists(self) -> DataFrame:
        return structured.type_lists(self.contexts)

    @table
    def prototype(self) -> DataFrame:
        names = self.numbered.select("prototype_id", "proto", "proto_qual")
        return self._of_all_functions(
            "prototype", names.toDF("id", "symbol", "qual_symbol")
        )

    @table
    def prototype_origin(self) -> DataFrame:
        """Source record key for each prototype id, used to match records during a refresh."""
        origins = self.numbered.select("prototype_id", structured.record_key())
        return self._of_all_functions("prototype_origin", origins)

    @table
    def type_origin(self) -> DataFrame:
        """Source context for each type id, used to match contexts during a refresh."""
        return self.contexts.drop(*SYMBOL_FIELDS)

    @table
    def type_symbol(self) -> DataFrame:
        return self.contexts.select("id", "symbol")

    @table
    def module_symbol(self) -> DataFrame:
        return self.dimensions["module_symbol"]

    @table
    def type_module_ref(self) -> DataFrame:
        return self._location_links("module_symbol", "module_id")

    @table
    def crate_symbol(self) -> DataFrame:
        return self.dimensions["crate_symbol"]

    @table
    def type_crate_ref(self) -> DataFrame:
        return self._location_links("crate_symbol", "crate_id")

    @table
    def type_import_map(self) -> DataFrame:
        return structured.link_reexports(
            self.records.import_map, self.contexts, self.link_targets
        )

    @table
    def prototype_owner_ref(self) -> DataFrame:
        links = structured.link_owners(self.numbered, self.link_targets)
        links = links.select("owner_type_id", "prototype_id", "generic_args")
        return self._of_all_functions("prototype_owner_ref", links, self.link_targets)

    @table
    def prototype_arg_order_ref(self) -> DataFrame:
        arguments = structured.compose_arguments(self.numbered, self.type_lists)
        arguments = arguments.select(
            "prototype_id", "sort_order", "type_ids", "category"
        )
        return self._of_all_functions(
            "prototype_arg_order_ref", arguments, self.type_lists
        )

    @table
    def prototype_return_ref(self) -> DataFrame:
        returns = structured.compose_returns(self.numbered, self.type_lists)
        returns = returns.select("prototype_id", "type_ids", "category")
        return self._of_all_functions("prototype_return_ref", returns, self.type_lists)

    @table
    def prototype_type_ref(self) -> DataFrame:
        links = structured.index_type_usage(self.numbered, self.link_targets)
        links = links.select("prototype_id", "type_id", "kind", "category")
        return self._of_all_functions("prototype_type_ref", links, self.link_targets)

    @table
    def deprecated(self) -> DataFrame:
        return self.dimensions["deprecated"]

    @table
    def deprecated_prototype_ref(self) -> DataFrame:
        links = structured.link_deprecation(self.numbered, self.deprecated)
        return self._of_all_functions(
            "deprecated_prototype_ref", links, self.deprecated
        )

    def index(self) -> list[str]:
        return write_draft_indexes(self.store, self.contexts)

    def notes(self) -> dict[str, object]:
        return {"is_compact": self.is_compact}

    def _of_all_functions(
        self, name: str, df: DataFrame, *joined_tables: DataFrame
    ) -> DataFrame:
        """Return the complete table from its rows for `numbered` (all functions in a full build).

        Stored tables are clustered by function id. Broadcast joins preserve that order, so
        clustering is skipped if all `joined_tables` are small enough to broadcast.
        """
        if self.store is None or all(map(fits_broadcast, joined_tables)):
            return df
        return cluster_for_search(name, df)

    def _dimension_values(self) -> dict[str, DataFrame]:
        types = known_types(self.declarations)
        return {
            "module_symbol": types.select(
                F.col("module_symbol").alias("symbol")
            ).dropna(),
            "crate_symbol": types.select(
                F.col("crate_symbol").alias("symbol")
            ).dropna(),
            "deprecated": self.functions.select(
                F.col("deprecated").alias("since")
            ).dropna(),
        }

    def _located_by(self, name: str) -> DataFrame:
        with_location = self.contexts.filter(F.col(name).isNotNull())
        return with_location.select(
            F.col("id").alias("type_id"), F.col(name).alias("symbol")
        )

    def _location_links(self, name: str, id_column: str) -> DataFrame:
        links = replace_with_id(self._located_by(name), self[name], "symbol", id_column)
        return links.select(id_column, "type_id")


class CompactCatalog(StructuredCatalog):
    """Structured catalogue with linear-size link tables and identical search results.

    The full catalogue links a slot to every context of its key, so a type used in many slots and
    many tuples fans out to their Cartesian product. Contexts with the same key and category are
    equivalent for search, so only the one with the lowest id is linked here.
    """

    is_compact = True


def summarize_prototypes(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Return each prototype with its deprecation, return category and type link counts."""
    links = (
        catalog["prototype_type_ref"].select("prototype_id", "kind"),
        catalog["prototype_owner_ref"].select(
            "prototype_id", F.lit("owner").alias("kind")
        ),
        catalog["prototype_arg_order_ref"].select("prototype_id", "sort_order"),
    )
    count_exprs = (
        F.count_if(F.col("kind") == kind).alias(f"{kind}_links")
        for kind in ("owner", "return", "arg")
    )
    counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), links)
        .groupBy("prototype_id")
        .agg(*count_exprs, F.count("sort_order").alias("arg_rows"))
    )
    returns = catalog["prototype_return_ref"].select(
        "prototype_id", F.col("category").alias("return_category")
    )
    summary = catalog["prototype"].withColumnRenamed("id", "prototype_id")
    for detail in (lookup_deprecation(catalog), counts, returns):
        summary = summary.join(detail, "prototype_id", "left")
    return summary.fillna(0, counts.columns[1:]).withColumnRenamed("prototype_id", "id")
