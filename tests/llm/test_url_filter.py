"""Tests that URL classification agrees with a brute-force check of every rule against every URL."""

import random
import re

from pyspark.sql import functions as F

from footfall.llm.ranges import compute_range_bounds
from footfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    create_rule_table,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import PAGE_SCHEMA, create_df, with_conflicting_columns


def brute_force_verdict(page_id, url, rules, default):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return page_id, host, path, rule, verdict


def test_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é", "b"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            rng.choices(["/", "/a", "/ab", "/😀", "/A"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), random_host(), random_path()) for _ in range(150)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1400)] + [
        "https://b.a/a/ab"
    ] * 700
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, enumerate(urls)),
        create_rule_table(spark, rules),
        BLOCK,
    )
    assert_same_rows(
        classified_df,
        [brute_force_verdict(*page, rules, BLOCK) for page in enumerate(urls)],
    )


def test_classifies_edge_case_urls_and_rules(spark):
    rules = [
        (BLOCK, "Example.org", "/es/"),
        (ALLOW, "example.org", "/es/"),
        (ALLOW, "org", "/es/very-long-path"),
        (BLOCK, "net", None),
        (BLOCK, None, "/"),
        (None, "com", "/"),
    ]
    pages = [
        (1, "HTTP://WWW.Example.ORG/es/A?q=/en#x"),
        (2, "http://example.org/es/very-long-path"),
        (3, "http://notexample.org/es/"),
        (4, "http://example.org/ES/"),
        (5, "example.org/es/"),
        (6, None),
        (None, "http://x.net?a=http://y.com/"),
        (None, "http://x.net?a=http://y.com/"),
        (7, "http://x.com/" + "p" * 100_000),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)),
        create_rule_table(spark, rules),
    )
    assert_same_rows(
        classified_df,
        [
            (1, "www.example.org", "/es/A", "example.org/es/", BLOCK),
            (2, "example.org", "/es/very-long-path", "org/es/very-long-path", ALLOW),
            (3, "notexample.org", "/es/", None, ALLOW),
            (4, "example.org", "/ES/", None, ALLOW),
            (5, "", "", None, ALLOW),
            (6, "", "", None, ALLOW),
            (None, "x.net", "", "net", BLOCK),
            (None, "x.net", "", "net", BLOCK),
            (7, "x.com", "/" + "p" * 100_000, None, ALLOW),
        ],
    )


def test_uses_default_verdict_without_rules(spark):
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, [(1, "http://a/")]),
        create_rule_table(spark, []),
        BLOCK,
    )
    assert to_tuples(classified_df) == [(1, "a", "/", None, BLOCK)]


def test_drop_blocked_preserves_allowed_rows(spark):
    rows = [
        (1, "http://a.net/"),
        (1, "http://a.org/"),
        (None, "http://net/"),
        (None, None),
    ] * 2
    pages_df = with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    allowed_df = drop_blocked(pages_df, create_rule_table(spark, [(BLOCK, "net", "/")]))
    assert_same_rows(allowed_df, pages_df.filter("url IS NULL OR url LIKE '%org%'"))


def test_range_bounds_preserve_order_and_split_hot_key(spark):
    df = spark.range(30_000).withColumn(
        "key", F.struct(F.least("id", F.lit(15_000)), "id")
    )
    by_range = df.groupBy(compute_range_bounds(df, F.col("key")).number(F.col("key")))
    ranges = sorted(to_tuples(by_range.agg(F.min("id"), F.max("id"))))
    assert all(
        previous[2] + 1 == current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert max(max_id - min_id for _, min_id, max_id in ranges) < 3000
