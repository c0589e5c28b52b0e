"""Per-step and end-to-end queries for the flat catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.analytics import audits
from sigatlas.concurrency import run_concurrently
from sigatlas.operators import flat, members, records, types
from sigatlas.operators.joins import lookup
from sigatlas.operators.numbering import assign_ids, dictionary
from sigatlas.operators.views import declared_views, render_views, type_views
from sigatlas.queries.inputs import read_declarations, read_functions, refreshed_records
from sigatlas.sources.staging import unique_staging_path, stage, stage_compact
from sigatlas.sources.tables import Records, read_table


def _load_type_views(spark: SparkSession, folder: str) -> DataFrame:
    _, type_decl, import_map = Records.read(spark, folder)
    return type_views(type_decl, import_map)


def _load_rendered_prototypes(spark: SparkSession, folder: str) -> DataFrame:
    rendered_views = stage_compact(render_views(_load_type_views(spark, folder)))
    return flat.render_prototypes(read_functions(spark, folder), rendered_views)


def normalize_generics(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened function records, with missing generics replaced by an empty array."""
    return read_functions(spark, folder).select("src_crate", *records.IDENTITY_COLUMNS)


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate type records and count their occurrences across crates."""
    return records.dedupe_records(read_table(spark, folder, "type_decl"))


def clean_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate functions, adding an occurrence count and a deterministic id."""
    return records.clean_functions(read_functions(spark, folder))


def register_types(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an id to each distinct type key, including keys that occur only inside containers."""
    return types.register_types(read_declarations(spark, folder))


def register_member_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return types that appear only as container elements and are not declared by any crate."""
    known_types = types.known_types(read_declarations(spark, folder))
    return known_types.filter(F.col("origin") == "element").drop("origin")


def unpivot_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each distinct function into one row per owner, argument and return type."""
    functions = records.distinct_functions(read_functions(spark, folder))
    slots = records.unpivot_signatures(functions, "proto_qual").dropna()
    return slots.select("proto_qual", "kind", "slot_order", "lookup_key")


def expand_members(spark: SparkSession, folder: str) -> DataFrame:
    """Explode signatures into slots and their slice and tuple elements."""
    views = stage(declared_views(read_declarations(spark, folder)))
    return members.expand_members(read_functions(spark, folder), views)


def reexport_variants(spark: SparkSession, folder: str) -> DataFrame:
    """For each function, find the crates that re-export any of its types under another path."""
    return members.reexport_variants(
        read_functions(spark, folder), stage(_load_type_views(spark, folder))
    )


def remap_members(spark: SparkSession, folder: str) -> DataFrame:
    """Map each variant's members to the paths exported by its crate."""
    return members.remap_members(
        read_functions(spark, folder), stage(_load_type_views(spark, folder))
    )


def qualify_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the qualified name of every member of an original or variant prototype."""
    return members.qualify_members(
        read_functions(spark, folder), stage(_load_type_views(spark, folder))
    )


def render_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Render the slots of all original and variant prototypes in short and qualified form."""
    rendered_views = stage(render_views(_load_type_views(spark, folder)))
    return members.render_slots(read_functions(spark, folder), rendered_views)


def render_prototypes(spark: SparkSession, folder: str) -> DataFrame:
    """Render original and variant signatures in brief and qualified form, without a build."""
    prototypes = _load_rendered_prototypes(spark, folder).filter(
        F.col("qual_symbol").isNotNull()
    )
    return prototypes.select("via_crate", "symbol", "qual_symbol", "brief_symbol")


def owner_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to the crates that declare or re-export a function's owner type."""
    owners = members.used_members(
        read_functions(spark, folder), _load_type_views(spark, folder), ["owner"]
    )
    return dictionary(owners.select(F.col("crate_symbol").alias("symbol")), "symbol")


def link_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Link each original and variant prototype to the ids and names of its owner's crates."""
    links = stage_compact(
        flat.owner_crates(
            _load_rendered_prototypes(spark, folder), "proto_qual", "via_crate"
        )
    )
    links_with_ids = lookup(links, dictionary(links, "symbol"), "symbol")
    crate_links = links_with_ids.withColumnsRenamed(
        {"id": "crate_id", "symbol": "crate_symbol"}
    )
    return crate_links.select("proto_qual", "via_crate", "crate_id", "crate_symbol")


def type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension table of searchable short type names."""
    names = members.type_names(
        read_functions(spark, folder), _load_type_views(spark, folder)
    )
    return assign_ids(names, ["symbol"]).select("symbol", "id", "n_keys")


def index_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inverted index from short type name to the functions that take or return it."""
    return flat.index_type_names(
        _load_rendered_prototypes(spark, folder), "proto_qual", "via_crate"
    )


def deprecation_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deprecation version dimension table shared by both catalogues."""
    return records.deprecation_versions(read_functions(spark, folder))


def propagate_deprecation(spark: SparkSession, folder: str) -> DataFrame:
    """Link each original and variant prototype to its deprecation versions."""
    functions = read_functions(spark, folder)

    def filter_by_deprecated_signature() -> DataFrame:
        deprecations = stage(flat.signature_deprecations(functions))
        return stage(
            lookup(functions, deprecations, ["owner_key", "proto_qual"], "left_semi")
        )

    affected, views, versions = run_concurrently(
        spark,
        filter_by_deprecated_signature,
        lambda: stage(
            _load_type_views(spark, folder).select("lookup_key", "via_crate")
        ),
        lambda: records.deprecation_versions(functions),
    )
    prototypes = flat.assemble_prototypes(affected, views, "owner_key", "proto_qual")
    links = flat.propagate_deprecation(prototypes, affected, "proto_qual", "via_crate")
    return lookup(links, versions, "since").select(
        "proto_qual", "via_crate", F.col("id").alias("deprecated_id"), "since"
    )


def check_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting input records that share a key."""
    return audits.find_duplicate_source_keys(Records.read(spark, folder))


def reconcile_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rendered signature with the signature text in its source record."""
    type_decl = read_table(spark, folder, "type_decl")
    return audits.reconcile_signatures(read_functions(spark, folder), type_decl)
