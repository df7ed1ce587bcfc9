"""Tests for Bloom filter cascades and URL rules against naive lookups. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.made_up_texts import get_physical_plan, with_conflicting_columns
from waybill.llm import bloom_cascade, queries, url_filter
from waybill.llm.bloom_cascade import BloomCascade
from waybill.llm.url_filter import apply_url_rules, create_rule_table
from waybill.operators.frames import create_literal_df


def pages(spark, urls):
    return with_conflicting_columns(
        create_literal_df(spark, enumerate(urls), "page_id long, url string")
    )


def test_query_matches_reference_sql_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python")
    )
    assert_same_rows(
        verdicts_df.toArrow(),
        connect(sample_dir),
        queries.get_reference_sql("url_verdicts"),
    )


def test_later_cascade_levels_correct_all_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_ERROR_RATE", 1 / 4)
    universe = spark.range(20_000).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(
        universe.filter("key < 1000"), universe.union(universe)
    )
    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.levels[0].admits(col("key"))).count() > 1000
    assert universe.filter(
        cascade.contains(col("key")) != (col("key") < 1000)
    ).isEmpty()


def test_edge_case_urls_are_parsed_and_classified_as_documented(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://A.Example.net/en/x?u=http://b.org/#y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://counterexample.net/en/": (
            "counterexample.net",
            "/en/",
            "net/",
            "block",
        ),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.org/fr/\n📦": ("É.org", "/fr/\n📦", "org/fr/", "allow"),
        f"http://{'a.' * 50_000}net/{'b' * 99_999}": (
            f"{'a.' * 50_000}net",
            f"/{'b' * 99_999}",
            "net/",
            "block",
        ),
    }
    verdicts_df = apply_url_rules(
        pages(spark, [*cases] * 2), create_rule_table(spark, queries.URL_RULES)
    )
    assert [row[1:] for row in sorted(verdicts_df.collect())] == [*cases.values()] * 2


@pytest.mark.parametrize("rules_per_pass", [1000, 20])
def test_large_rule_set_matches_brute_force_evaluation(
    spark, monkeypatch, rules_per_pass
):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", rules_per_pass)
    rng = Random(2)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(50)
    ] + [("allow", "ab.ab", "")]
    urls = [generate_host_and_path(4) for _ in range(500)]

    def match_by_brute_force(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else (None, "block")

    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("allow", None, "/"),
        ("allow", "", None),
    ]
    pages_df = pages(spark, [f"https://{host}{path}" for host, path in urls])
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules + invalid_rules), otherwise="block"
    )
    assert [row[3:] for row in sorted(verdicts_df.collect())] == [
        match_by_brute_force(*url) for url in urls
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(
                pages(spark, []), create_rule_table(spark, queries.URL_RULES)
            )
        )
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(pages(spark, ["x://net/"]), create_rule_table(spark, []))
    ) == [(0, "net", "/", None, "allow")]
