"""Tests for fingerprint sketches and the peeling decoder, checked against exact set differences."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_digest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)
from waybill.llm.fingerprints import (
    TABLE_WIDTH,
    compare_versions,
    fingerprint,
    paragraph_digests,
    subtract,
)
from waybill.llm.storage import materialize
from waybill.operators.frames import create_literal_df

SPARK_HASH_SEED = 42


def digests(text):
    paragraphs = {line.strip(" \t\r\v\f") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(paragraph.encode(), SPARK_HASH_SEED), signed=True)
        for paragraph in paragraphs
    }


def make_numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def versions(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "pair int, old string, new string")
    )


@pytest.fixture(scope="module")
def compared(spark):
    """An ``(old_text, new_text, comparison_row)`` tuple for each pair of document versions."""
    rng = Random(11)
    pairs = [
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(3, 20_002)),
        ),
        (
            make_numbered_paragraphs(range(1500)),
            make_numbered_paragraphs(range(1000, 2500)),
        ),
        ("a\nb\nb\nc", " c \r\n\n\nb\na"),
        *zip(
            EDGE_CASE_TEXTS * 2,
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[1:], None],
            strict=True,
        ),
        *(
            [
                make_numbered_paragraphs(rng.sample(range(60), rng.randrange(50)))
                for _ in "ab"
            ]
            for _ in range(150)
        ),
    ]
    results = compare_versions(versions(spark, pairs), "old", ["new"]).collect()
    return [
        (*pairs[row.pair], row) for row in sorted(results, key=lambda row: row.pair)
    ]


def test_peeling_recovers_exact_paragraph_diff(compared):
    for old_text, new_text, row in compared:
        old, new = digests(old_text), digests(new_text)
        assert (row.new.removed, row.new.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.new.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old.fingerprint == row.new.fingerprint) == (old == new)
        assert (row.old.paragraphs, row.digest) == (len(old), "extra")


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    small_diff, large_diff = (row for _, _, row in compared[:2])
    assert (
        small_diff.new.width == TABLE_WIDTH
        and len(small_diff.old.fingerprint.split()) == 3 * TABLE_WIDTH
    )
    assert large_diff.new.width == 64 * TABLE_WIDTH


def test_stored_fingerprints_recover_small_diff_and_flag_large_diff_as_incomplete(
    spark,
):
    pairs_df = versions(
        spark,
        [
            (make_numbered_paragraphs(range(99)), make_numbered_paragraphs(range(100))),
            (make_numbered_paragraphs(range(99)), None),
        ],
    )
    fingerprints_df = materialize(
        pairs_df.select(
            "pair",
            *[
                fingerprint(paragraph_digests(name)).alias(name)
                for name in ("old", "new")
            ],
        )
    )
    (_, small_diff), (_, large_diff) = sorted(
        fingerprints_df.select(
            "pair", subtract(col("old"), col("new")).alias("change")
        ).collect()
    )
    assert (small_diff.complete, small_diff.removed, set(small_diff.added)) == (
        True,
        [],
        digests(make_numbered_paragraphs([99])),
    )
    assert not large_diff.complete


def test_compare_versions_avoids_shuffle_and_handles_empty_input(spark):
    result_df = compare_versions(materialize(versions(spark, [])), "old", ["new"])
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Exchange", "Python")
    )
    assert collect_sorted_rows(result_df) == []
