"""URL allowlist and blocklist filtering in pure Spark SQL, without a join.

A rule's key is its host followed by its path. A URL's candidate keys combine a host suffix with a path
prefix, one for each rule shape (host label count and path length). One Bloom filter cascade identifies
exactly which candidate keys of all URLs match a rule, and a second identifies which of those are blocked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from waybill.llm.bloom_cascade import BloomCascade
from waybill.llm.expressions import nested_literal, null_to_empty
from waybill.llm.storage import materialize
from waybill.operators.frames import with_pushdown_barrier

# Limits each pass's cascades to a few megabytes. Larger rule sets require multiple passes over the URLs.
RULES_PER_PASS = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a small list of ``(verdict, host, path)`` tuples."""
    rules_df = spark.range(1, numPartitions=1).select(
        explode(nested_literal(list(rules), "ARRAY<ARRAY<STRING>>"))
    )
    return rules_df.selectExpr("col[0] AS verdict", "col[1] AS host", "col[2] AS path")


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, otherwise: str = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every ``page_id, url`` row in ``pages_df``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path; a null or empty path matches every path.
    Host matching is ASCII case-insensitive, and any port or user info is treated as part of the host.
    The longest matching rule takes precedence, with ties broken by the longer host. A rule listed as
    both ``allow`` and ``block`` blocks. Rules without a host or a valid verdict are ignored.

    An unmatched URL gets a null ``rule`` and the default verdict ``otherwise``. So does a URL that is
    null or lacks ``://``; its host and path are empty. Duplicate rows get the same verdict, empty input
    produces empty output, and other columns are ignored.
    """
    url = null_to_empty("url")
    urls_df = pages_df.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None)
        .cast("STRUCT<length INT, host_length INT, rule STRING, blocks BOOLEAN>")
        .alias("best"),
    )
    urls_df = with_pushdown_barrier(urls_df, ["host", "path"])
    unique_rules_df = materialize(_deduplicate_rules(rules))
    num_passes = -(-unique_rules_df.count() // RULES_PER_PASS)
    for pass_index in range(num_passes):
        pass_rules_df = unique_rules_df.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        urls_df = _with_best_rule(
            materialize(urls_df) if pass_index else urls_df, pass_rules_df
        )
    verdict = (
        when(col("best.blocks"), "block")
        .when(~col("best.blocks"), "allow")
        .otherwise(otherwise)
    )
    return urls_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = regexp_replace(null_to_empty("path"), "^(?=[^/])", "/")
    return (
        rules.filter(
            (col("host") != "")
            & ~col("host").contains("/")
            & col("verdict").isin("allow", "block")
        )
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max(col("verdict") == "block").alias("blocks"))
    )


def _with_best_rule(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    shapes = [
        row.asDict()
        for row in rules.select("labels", "path_length").distinct().collect()
    ]
    applicable_shapes = F.filter(
        nested_literal(shapes, "ARRAY<STRUCT<labels INT, path_length INT>>"),
        lambda shape: shape.path_length <= length("path"),
    )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape.labels
        )
        return concat(host_suffix, left("path", shape.path_length))

    keys = transform(applicable_shapes, build_key)
    rule_filter = BloomCascade.build(
        rules.select("key"), universe=urls_df.select(explode(keys).alias("key"))
    )
    block_filter = BloomCascade.build(
        rules.filter("blocks").select("key"), universe=rules.select("key")
    )

    def build_match_struct(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            block_filter.contains(key).alias("blocks"),
        )

    best_match = array_max(
        transform(F.filter(keys, rule_filter.contains), build_match_struct)
    )
    return urls_df.withColumn("best", greatest("best", best_match))
