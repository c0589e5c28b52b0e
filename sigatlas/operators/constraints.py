"""Validate the key and value constraints that a relational database would enforce on insert."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.operators.joins import bit_mask

_ROW_RULES = ("not_null", "domain")


@dataclass(frozen=True)
class TableRules:
    """A table's primary key and allowed column values. All columns are non-nullable."""

    key: tuple[str, ...]
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


class ConstraintError(ValueError):
    """Raised when data violates a constraint that must hold before publishing."""


def count_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    """Sum each keyword's column over `rows`, returning one (`rule`, `violations`) row for each."""
    totals = (
        F.coalesce(F.sum(count), F.lit(0)).alias(rule) for rule, count in rules.items()
    )
    return rows.agg(*totals).unpivot([], list(rules), "rule", "violations")


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> DataFrame:
    """Count primary key, not-null and domain violations per table."""
    flagged = (
        _flag_violations(tables[name], spec, i)
        for i, (name, spec) in enumerate(rules.items())
    )
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), flagged)
    n_duplicates = F.count("*") - F.bit_count(F.bit_or("bit"))
    per_key = rows.groupBy(*rows.drop("bit", *_ROW_RULES).columns).agg(
        n_duplicates.alias("primary_key"),
        *(F.count_if(rule).alias(rule) for rule in _ROW_RULES),
    )
    # Include empty tables in the report.
    table_ids = rows.sparkSession.range(len(rules), numPartitions=1).toDF("table")
    rule_names = ["primary_key", *_ROW_RULES]
    per_table = (
        per_key.unionByName(table_ids, allowMissingColumns=True)
        .groupBy(F.col("table").cast("int").alias("table"))
        .agg(*(F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in rule_names))
    )
    has_domains = F.lit([bool(spec.domains) for spec in rules.values()])[F.col("table")]
    return (
        per_table.unpivot("table", rule_names, "rule", "violations")
        .filter((F.col("rule") != "domain") | has_domains)
        .select(
            F.lit(list(rules))[F.col("table")].alias("table_name"), "rule", "violations"
        )
    )


def check_orphans(links: Mapping[str, DataFrame], parents: DataFrame) -> DataFrame:
    """Count orphaned rows per link table, using the columns of `parents` as the join key."""
    reports = []
    for name, rows in links.items():
        per_parent = rows.groupBy(*parents.columns).count()
        orphans = per_parent.join(parents, parents.columns, "left_anti")
        reports.append(
            _with_table_name(name, count_violations(orphans, orphan=F.col("count")))
        )
    return reduce(DataFrame.unionByName, reports)


def enforce_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> None:
    """Raise a `ConstraintError` listing the violated constraints, if there are any."""
    counts = sorted(check_constraints(tables, rules).collect())
    if violations := [
        f"{name}: {count} break {rule}" for name, rule, count in counts if count
    ]:
        raise ConstraintError(", ".join(violations))


def _flag_violations(rows: DataFrame, rules: TableRules, table_id: int) -> DataFrame:
    """Return each row's key and violation flags. Key columns are named by position and type,
    so that all tables can share a single shuffle.

    One integer key column is split into a bitmap word index and a `bit`, so that 64 consecutive
    ids aggregate into one shuffled row.
    """
    types = dict(rows.dtypes)
    key_parts = {name: F.col(name) for name in rules.key}
    bit = F.lit(0)
    if int_keys := [name for name in rules.key if types[name] in ("int", "bigint")]:
        bitmap_key = "prototype_id" if "prototype_id" in int_keys else int_keys[-1]
        key_parts[bitmap_key], bit = F.shiftright(bitmap_key, 6), F.coalesce(
            bitmap_key, bit
        )
    key = (
        key_parts[name].alias(f"key_{i}_{types[name]}")
        for i, name in enumerate(rules.key)
    )
    null_checks = (F.col(name).isNull() for name in rows.columns)
    domain_checks = (
        ~F.col(name).isin(*values).eqNullSafe(True)
        for name, values in rules.domains.items()
    )
    flags = (
        reduce(or_, checks, F.lit(False)) for checks in (null_checks, domain_checks)
    )
    flag_cols = (flag.alias(rule) for flag, rule in zip(flags, _ROW_RULES))
    return rows.select(
        F.lit(table_id).alias("table"), *key, bit_mask(bit).alias("bit"), *flag_cols
    )


def _with_table_name(table_name: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(table_name).alias("table_name"), "rule", "violations")
