"""URL filtering with allow and block rules, matched by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and all keys sharing a prefix
form one interval in sort order. These intervals are either nested or disjoint, so URLs and interval
endpoints are sorted together and scanned once for hosts and once for paths. The rule table can be
any size: it is never broadcast, and URLs are never paired with non-matching rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.ranges import compute_range_bounds
from footfall.llm.texts import ascii_lower, text_or_empty, wrap_in_struct
from footfall.operators.joins import lookup_join
from footfall.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix bounds all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_FIRST_TIE, _LAST_TIE = -(2**63), 2**63 - 1


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` of every row.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins; ties go to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Rules with a null host or verdict are
    ignored, and a rule without a path matches all paths. Duplicate rows and null ids are classified
    normally, extra columns are ignored, and empty input gives an empty result.
    """
    urls = pages.select(_parse_url_columns(id_column, url_column))
    rules = (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            ascii_lower(F.col("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    host_matches = materialize(_match_longest_hosts(urls, rules), "url-hosts")
    unmatched_urls = host_matches.filter(F.col("ruled_host").isNull()).select("url")
    rule_matches = _match_longest_rules(
        host_matches.filter(F.col("ruled_host").isNotNull()), rules
    )
    return rule_matches.unionByName(unmatched_urls, allowMissingColumns=True).select(
        F.col("url.id").alias(id_column),
        "url.host",
        "url.path",
        F.col("rule.text").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Drop the rows blocked by :func:`classify_urls`, preserving all columns."""
    classified = classify_urls(pages, rules, default, id_column, url_column)
    join_keys = ["id", "host", "path"]
    blocked = (
        classified.filter(F.col("verdict") == BLOCK)
        .drop("rule", "verdict")
        .toDF(*join_keys)
    )
    keyed_pages = wrap_in_struct(
        pages, **dict(zip(join_keys, _parse_url_columns(id_column, url_column)))
    )
    return lookup_join(keyed_pages, blocked, join_keys, "left_anti").select("row.*")


def _parse_url_columns(id_column: str, url_column: str) -> list[Column]:
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [
        F.col(id_column).alias("id"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    ]


def _reversed_labels(host: Column | str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _host_key(labels: Column) -> Column:
    """Build a host key with a trailing dot, so ``example.org`` does not match ``example2.org``."""
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(labels: Column, path: Column) -> Column:
    return F.concat(_host_key(labels), F.lit(b"?"), path.cast("binary"))


def _match_longest_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each URL a unique id and find the labels of its longest matching rule host."""
    labels = _reversed_labels("host")
    probes = urls.select(
        _host_key(labels).alias("key"),
        F.xxhash64("*").alias("tie"),
        F.struct("*").alias("url"),
    )
    hosts = rules.select(
        _host_key(labels).alias("key"), labels.alias("value")
    ).distinct()
    return _longest_prefix_match(probes, hosts).select(
        F.monotonically_increasing_id().alias("number"),
        "url",
        F.col("value").alias("ruled_host"),
    )


def _match_longest_rules(host_matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest rule matching each URL's path under its matched host or a parent domain."""
    domain_labels = F.slice("ruled_host", 1, "labels")
    probes = host_matches.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), F.size("ruled_host")))
    ).select(
        _path_key(domain_labels, F.col("url.path")).alias("key"),
        F.col("number").alias("tie"),
        "url",
    )
    rule_text = F.concat("host", "path")
    sortable_rule = F.struct(
        F.length(rule_text).alias("length"),
        F.length("host").alias("host_length"),
        rule_text.alias("text"),
        "verdict",
    )
    prefixes = rules.select(
        _path_key(_reversed_labels("host"), F.col("path")).alias("key"),
        sortable_rule.alias("value"),
    )
    return (
        _longest_prefix_match(probes, prefixes)
        .groupBy("tie", "url")
        .agg(F.max("value").alias("rule"))
    )


def _longest_prefix_match(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Attach to each probe the ``value`` of the longest prefix matching its ``key``.

    Uses a sweep line over ``prefixes``, which must be distinct. A prefix is pushed at the start of
    its interval and popped at the end. The running sum of pushes and pops is the depth of the stack
    of open intervals, whose top is the last prefix pushed at that depth. Each key range is scanned
    independently, with intervals replicated to every range they overlap. ``tie`` is a salt that
    spreads a hot key across ranges.
    """

    def make_sort_key(key: Column, salt: Column) -> Column:
        return F.struct(key.alias("key"), salt.alias("tie"))

    key = F.col("key")
    end_key = F.concat("key", F.lit(_UPPER_BOUND_SENTINEL))
    all_keys = probes.select("key", "tie").union(
        prefixes.select("key", F.lit(_FIRST_TIE))
    )
    bounds = compute_range_bounds(all_keys, make_sort_key(key, F.col("tie")))
    overlapping_ranges = F.sequence(
        bounds.number(make_sort_key(key, F.lit(_FIRST_TIE))),
        bounds.number(make_sort_key(end_key, F.lit(_LAST_TIE))),
    )
    push = F.struct("key", F.lit(1).alias("step"), "value")
    pop = F.struct(
        end_key.alias("key"), F.lit(-1).alias("step"), F.lit(None).alias("value")
    )
    interval_events = prefixes.withColumn(
        "range", F.explode(overlapping_ranges)
    ).select("range", F.inline(F.array(push, pop)))
    probe_events = probes.withColumns(
        {"range": bounds.number(make_sort_key(key, F.col("tie"))), "step": F.lit(0)}
    )

    running_window = Window.orderBy("key", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    stack_depth = F.sum("step").over(running_window.partitionBy("range"))
    stack_top = F.last("value", ignorenulls=True).over(
        running_window.partitionBy("range", "height")
    )
    return (
        probe_events.unionByName(interval_events, allowMissingColumns=True)
        .withColumn("height", stack_depth)
        .withColumn("value", stack_top)
        .filter(F.col("step") == 0)
        .select(*probes.columns, "value")
    )
