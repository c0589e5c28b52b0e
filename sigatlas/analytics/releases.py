"""Track API changes across crate releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.operators.joins import lookup
from sigatlas.operators.numbering import assign_ids
from sigatlas.operators.records import non_null_slots
from sigatlas.operators.types import keys_using
from sigatlas.sources.export_files import loaded_files, latest_files
from sigatlas.sources.staging import releasing_staged, stage
from sigatlas.sources.store import Store


def api_changes(fn_decl: DataFrame, files: DataFrame) -> DataFrame:
    """Diff the latest and stored signatures of each re-extracted crate, per function name."""
    latest = stage(latest_files(files, "fn_decl"))
    new = latest.select("src_crate", F.inline("records")).withColumn(
        "is_new", F.lit(True)
    )
    old = lookup(fn_decl, latest.select("src_crate"), "src_crate", "left_semi")
    records = new.unionByName(
        old.withColumn("is_new", F.lit(False)).select(*new.columns)
    )

    def is_deprecated(in_snapshot: Column) -> Column:
        """Return whether the signature is deprecated in a snapshot, or null if it is absent."""
        return F.bool_or(F.when(in_snapshot, F.col("deprecated").isNotNull()))

    owner_key = F.coalesce("owner.lookup_key", F.lit("")).alias("owner_key")
    signatures = records.groupBy("src_crate", owner_key, "proto", "proto_qual").agg(
        is_deprecated(~F.col("is_new")).alias("before"),
        is_deprecated(F.col("is_new")).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    return (
        signatures.filter(~before.eqNullSafe(after))
        .groupBy("src_crate", "owner_key", "proto")
        .agg(
            F.count_if(before.isNull()).alias("n_added"),
            F.count_if(after.isNull()).alias("n_removed"),
            F.count_if(after & ~before).alias("n_deprecated"),
            F.count_if(before & ~after).alias("n_revived"),
            F.bool_or(after.isNull()).alias("is_breaking"),
        )
    )


def signature_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per signature and run of consecutive releases."""
    loaded = loaded_files(files, "fn_decl")
    snapshots = stage(
        loaded.withColumn("records", F.array_distinct("records.proto_qual"))
    )
    releases = assign_ids(snapshots, ["src_crate", "written_at", "file_id"], "release")
    # Each occurrence emits +1 at its release and -1 at the next. Within a run these cancel during
    # map-side aggregation, leaving only the start and end boundaries to be paired.
    exploded = releases.select(
        "src_crate", "release", F.explode("records").alias("proto_qual")
    )
    deltas = F.create_map("release", F.lit(1), F.col("release") + 1, F.lit(-1))
    boundaries = (
        exploded.select(
            "src_crate", "proto_qual", F.explode(deltas).alias("release", "step")
        )
        .groupBy("src_crate", "proto_qual", "release")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    window = Window.partitionBy("src_crate", "proto_qual").orderBy("release")
    runs = boundaries.withColumn("until", F.lead("release").over(window)).filter(
        F.col("step") > 0
    )

    # Both joins are salted for skew: one release can start or end nearly all runs of a large crate.
    starts = releases.select(
        "release", F.col("file_id").alias("first_file_id"), "written_at"
    )
    ends = releases.select("src_crate", "release", "written_at")
    ends = ends.toDF("src_crate", "until", "valid_to")
    runs = stage(runs)
    history = lookup(
        lookup(runs, starts, "release"), ends, ["src_crate", "until"], "left", runs
    )
    return history.select(
        "src_crate",
        "proto_qual",
        "first_file_id",
        F.col("written_at").alias("valid_from"),
        "valid_to",
        (F.col("until") - F.col("release")).cast("int").alias("n_releases"),
    )


@releasing_staged()
def write_signature_history(files: DataFrame, folder: str) -> DataFrame:
    """Overwrite the `signature_history` table in the store at `folder` and return it."""
    store = Store(files.sparkSession, folder)
    store.update(replace={"signature_history": signature_history(files)})
    return store["signature_history"]


def removed_type_impact(
    functions: DataFrame, type_decl: DataFrame, files: DataFrame
) -> DataFrame:
    """Find types removed in each crate's latest release and count their usage in other crates."""
    latest = stage(
        latest_files(files, "type_decl").select("src_crate", "records.lookup_key")
    )
    current_types = latest.select(
        "src_crate", F.explode("lookup_key").alias("lookup_key")
    )
    own_types = type_decl.filter(F.col("decl.crate_symbol") == F.col("src_crate"))
    removed = (
        lookup(own_types, latest.select("src_crate"), "src_crate", "left_semi")
        .select("src_crate", "lookup_key")
        .subtract(current_types)
    )
    affected_keys = keys_using(removed.toDF("home", "used_key"), type_decl)
    impact = (
        lookup(
            non_null_slots(functions, "src_crate", "proto_qual"),
            affected_keys,
            "lookup_key",
        )
        .filter(F.col("src_crate") != F.col("home"))
        .groupBy("home", "used_key", "src_crate")
        .agg(F.count_distinct("proto_qual").alias("n"))
    )
    return (
        impact.unionByName(affected_keys.drop("lookup_key"), allowMissingColumns=True)
        .groupBy(
            F.col("home").alias("src_crate"), F.col("used_key").alias("lookup_key")
        )
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_signatures"),
            F.count("n").alias("n_crates"),
        )
    )
