"""Tests for the general-purpose operators: joins, ID assignment, ranking and constraints."""

import pytest
from pyspark.sql import functions as F

from sigatlas.operators.constraints import TableRules, check_constraints, check_orphans
from sigatlas.operators.joins import fits_broadcast, lookup, prefilter
from sigatlas.operators.numbering import (
    assign_ids,
    to_dense_ids,
    dictionary,
    add_ordered_sparse_ids,
    add_sparse_ids,
)
from sigatlas.operators.ranking import top_k
from sigatlas.queries import structured
from sigatlas.sources.staging import stage
from tests.support import assert_rows_equal, to_multiset


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have null keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(0, 60_000, 1, 8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(600).withColumn(
        "key", F.nullif(F.col("id") % 500, F.lit(7)).cast("int")
    )
    assert to_multiset(lookup(skewed, lookup_df, "key", how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_keys_across_partitions(
    spark, skewed, without_broadcasts, uncoalesced
):
    lookup_df = spark.range(1000).withColumn("key", F.col("id"))
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_fraction(lookup(skewed, lookup_df, "key", "left")) < 1 / 4


@pytest.mark.parametrize("n_rows, n_matches", [(2, 60_000), (1500, 1500)])
def test_lookup_reduces_skew_from_high_fanout_key(
    spark, without_broadcasts, uncoalesced, n_rows, n_matches
):
    def make_hot_key_df(size, id_col):
        key = F.greatest(F.col("id") - size, F.lit(0)).alias("key")
        return spark.range(0, size + 50, 1, 2).select(key, F.col("id").alias(id_col))

    def count_and_checksum(joined_df):
        return joined_df.agg(F.count("*"), F.sum(F.hash("key", "row", "match"))).first()

    left_df = make_hot_key_df(n_rows, "row")
    lookup_df = make_hot_key_df(n_matches, "match")
    plain_df = left_df.join(lookup_df, "key")
    salted_df = lookup(left_df, lookup_df, "key")
    assert (
        largest_partition_fraction(plain_df) > 0.99
        and largest_partition_fraction(salted_df) < 1 / 3
    )
    assert count_and_checksum(salted_df) == count_and_checksum(plain_df)


def test_only_tables_within_threshold_are_broadcast(spark):
    small_df = spark.range(3)
    large_df = spark.range(10**9)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert prefilter(spark.range(5), small_df).count() == 3
    assert prefilter(small_df, large_df) is small_df


def test_lookup_prefilters_large_table_to_avoid_shuffle(spark, capsys):
    lookup_df = spark.range(3_000_000).withColumn("hit", F.lit(1))
    result_df = lookup(spark.range(-2, 2), lookup_df, "id", "left")
    result_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(result_df, (-2, None), (-1, None), (0, 1), (1, 1))


def test_ids_follow_sort_order_across_partitions(spark, uncoalesced):
    values_df = spark.range(0, 5000, 1, 7).select(
        F.md5(F.col("id").cast("string")).alias("value")
    )
    rows_with_ids = sorted(assign_ids(values_df, ["value"], start=10).collect())
    assert rows_with_ids == list(
        enumerate(sorted(row.value for row in values_df.collect()), start=10)
    )


def test_id_assignment_splits_ties_across_partitions(skewed, uncoalesced):
    assert largest_partition_fraction(add_ordered_sparse_ids(skewed, ["key"])) < 1 / 4


def test_rows_marked_last_get_highest_ids(spark):
    values_df = spark.range(0, 100, 1, 4).toDF("value")
    value_by_id = dict(
        to_dense_ids(
            stage(add_sparse_ids(values_df, last=F.col("value") % 4 == 0))
        ).collect()
    )
    assert sorted(value_by_id) == list(range(1, 101))
    assert {value_by_id[row_id] for row_id in range(76, 101)} == set(range(0, 100, 4))


def test_dictionary_is_sorted_by_code_point(spark):
    words_df = spark.createDataFrame(
        zip(["𝒜", "ｱ", "a", "B", "", None, "a"]), "word string"
    )
    assert_rows_equal(
        dictionary(words_df, "word"), (1, ""), (2, "B"), (3, "a"), (4, "ｱ"), (5, "𝒜")
    )
    assert dictionary(words_df.limit(0), "word").isEmpty()


def test_top_k_applies_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
    assert_rows_equal(top_df, (98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2))


def test_constraint_violations_are_counted(spark):
    links_df = spark.sql(
        "SELECT * FROM VALUES (1, 'arg'), (1, 'arg'), (1, 'Arg'), (2, NULL), (NULL, 'arg'), "
        "(9, 'arg') AS links(id, kind)"
    )
    rules = {"links": TableRules(("id",), {"kind": ("arg", "return")})}
    report_df = check_constraints({"links": links_df}, rules)
    report_df = report_df.union(
        check_orphans({"links": links_df}, spark.range(3))
    ).drop("table_name")
    assert_rows_equal(
        report_df, ("primary_key", 2), ("not_null", 2), ("domain", 2), ("orphan", 2)
    )


def test_edge_case_records_produce_valid_structured_catalog(spark, odd):
    report_df = structured.check_constraints(spark, odd)
    assert [row.violations for row in report_df.collect()] == [0] * 29
