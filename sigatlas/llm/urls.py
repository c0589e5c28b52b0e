"""Allow or block URLs by host and path, using only built-in Spark functions.

Reversing a host's labels turns "this host and its subdomains" into a prefix match, and path rules
are already prefixes. One prefix join finds the rule hosts that match each address, and a second
finds the longest path rule for each of those hosts. Rules are sorted together with the addresses,
so this scales to any number of rules, even on a single host.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigatlas.llm.prefix_join import join_prefixes
from sigatlas.llm.rows import left_join_packed, unpack_rows
from sigatlas.llm.text import ascii_lower, null_to_empty
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to a `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def _reversed_host(host: Column) -> Column:
    """Reverse `example.net` to `net.example.`; the trailing dot avoids matching `net.examples.`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _address_key(reversed_host: Column, path: Column) -> Column:
    return F.concat(reversed_host, F.lit("/"), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's `site`, `prefix` and `choice`; the highest `choice` has priority."""
    host, path = F.col("host"), F.col("path")
    cleaned = rules.withColumns(
        {"host": ascii_lower(host), "path": null_to_empty(path)}
    )
    valid_rules = cleaned.filter(
        ~host.contains("/") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    priority = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        F.concat(host, path).alias("rule"),
        F.max("verdict").alias("verdict"),
    )
    return (
        valid_rules.groupBy(host, path)
        .agg(priority.alias("choice"))
        .select(
            _reversed_host(host).alias("site"),
            _address_key(_reversed_host(host), path).alias("prefix"),
            "choice",
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    A rule has a `verdict`, a `host` and a `path`. It matches URLs on that host or its subdomains
    whose path starts with the rule's path. The longest rule takes priority; ties go to the longer
    host, then to block over allow. If no rule matches, as with a null or malformed URL, `rule` is
    null and the verdict is `default`. A rule with a null path matches every path; rules with a null
    host or an unknown verdict are ignored. Duplicate pages are kept, empty input returns no rows,
    and other columns are preserved unless they share a name with an added column.
    """
    rules = stage(_normalize_rules(rules))
    address = F.struct(url_host("url").alias("host"), url_path("url").alias("path"))
    addresses = stage(pages.select(address.alias("key")).distinct())

    host_prefixes = rules.select(F.col("site").alias("prefix"))
    host_matches = join_prefixes(
        addresses, _reversed_host(F.col("key.host")), host_prefixes
    )
    host_matches = stage(host_matches.select("key", F.explode("stack").alias("site")))
    matches = join_prefixes(
        host_matches, _address_key(F.col("site"), F.col("key.path")), rules
    )
    longest = stage(
        matches.select("key", F.try_element_at("stack", F.lit(-1)).alias("prefix"))
    )
    by_address = lookup(longest.dropna(), rules, "prefix").groupBy("key")

    return unpack_rows(
        left_join_packed(
            pages, address, stage(by_address.agg(F.max("choice").alias("choice")))
        ),
        host=F.col("key.host"),
        path=F.col("key.path"),
        rule=F.col("choice.rule"),
        verdict=F.coalesce("choice.verdict", F.lit(default)),
    )
