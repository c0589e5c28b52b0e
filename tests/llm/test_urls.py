import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sigatlas.llm.prefix_join import join_prefixes
from sigatlas.llm.queries import URL_RULES
from sigatlas.llm.urls import classify_urls, create_rules_table
from tests.llm.corpus import (
    row_counts,
    preserves_colliding_columns,
    pages,
    uses_python_udf,
    with_clashes,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/1#top",
    "http://www.example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net.org/fr/x?u=http://example.net/",
    "http://example.net:80/en/",
    "http://net/",
    "http://É.example.com/de/😀\nx",
    "http://a..org/fr",
    "http://x.org/fr/" + "y" * 100_000,
]


def match_url_brute_force(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def assert_equals_brute_force(spark, urls, rules, rules_df):
    classified_df = classify_urls(
        with_clashes(pages(spark, [(1, url, None) for url in urls])), rules_df
    )
    rows = classified_df.collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter((url, *match_url_brute_force(url, rules)) for url in urls)
    assert preserves_colliding_columns(rows) and not uses_python_udf(classified_df)


def test_handles_edge_case_and_duplicate_urls(spark):
    assert_equals_brute_force(
        spark, EDGE_CASE_URLS * 2, URL_RULES, create_rules_table(spark, URL_RULES)
    )


def test_many_nested_rules_across_range_partitions(spark, without_broadcasts):
    rng = random.Random(0)

    def make_host():
        return ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, 3)))

    def make_path():
        return "/" + "".join(rng.choices("a/\x00\U0010ffff", k=rng.randint(0, 4)))

    verdicts = rng.choices(["allow", "block"], k=400)
    rules = [
        (verdict, make_host(), make_path()[: rng.randint(0, 4)]) for verdict in verdicts
    ]
    invalid_rules = [("block", None, "/"), (None, "a", "/aaaa"), ("maybe", "a", "/aaa")]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    )
    urls = [f"http://{make_host()}{make_path()}" for _ in range(1500)]
    assert_equals_brute_force(spark, urls, rules, with_clashes(rules_df))


def test_prefix_join_spreads_hot_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(4000).withColumn("name", F.lit("hot"))
    prefixes = spark.createDataFrame(
        [("",), ("ho",), ("hot",), ("hotter",)], "prefix string"
    )
    joined_df = join_prefixes(skewed_df, F.col("name"), prefixes)
    partition_sizes = row_counts(
        joined_df, F.spark_partition_id(), F.array_join("stack", "|")
    )
    assert {stack for _, stack in partition_sizes} == {"|ho|hot"}
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000


def test_empty_tables(spark):
    assert classify_urls(
        pages(spark, []), create_rules_table(spark, URL_RULES)
    ).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://net/", "")]), create_rules_table(spark, []), "block"
    )
    assert row_counts(classified_df, "rule", "verdict") == {(None, "block"): 1}
