"""Tests for exact deduplication with an extendible hash index, checked against a group-by-text reference."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, monotonically_increasing_id

from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    generate_prose,
)
from waybill.llm import exact_dedup, queries
from waybill.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from waybill.sources.folder import Folder


def reference_exact_dedup(texts):
    texts = [text or "" for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    rows = [
        (
            doc_id,
            max_id_by_text[text],
            texts.count(text),
            doc_id == max_id_by_text[text],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    return sorted(rows, key=repr)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_dedup(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, connect(sample_dir), queries.get_reference_sql("exact_dedup")
    )


def test_only_overflowing_buckets_split_and_siblings_share_slots(spark):
    directory = BucketDirectory().split([9, 9, 1, 1, 2, 2, 2, 2], capacity=10)
    assert directory.local_depths == [3, 3, 2, 1]
    assert [
        bucket
        for _, bucket in collect_sorted_rows(directory.slots(spark), "slot", "bucket")
    ] == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory.split([0] * 8, capacity=10) == directory


@pytest.mark.usefixtures("as_if_large")
def test_reopened_index_grows_and_resolves_collisions_by_chaining(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 8) for _ in range(150)),
        "A",
        "a ",
        generate_prose(rng, 50_000),
    ]
    texts += rng.choices(texts, k=60)
    docs = make_corpus(spark, texts)
    folder = Folder.scratch(spark)
    initial_index = HashIndex(folder, bucket_bytes=4000, hash_bits=7)
    initial_index.add(docs.filter("doc_id < 8"))
    reopened_index = HashIndex(folder, bucket_bytes=4000)
    reopened_index.add(docs.filter("doc_id >= 8"))

    assert (
        len(reopened_index.directory.local_depths)
        > len(initial_index.directory.local_depths)
        == 1
    )
    assert reopened_index.entries().agg(F.max("link")).first()[0] > 1
    assert collect_sorted_rows(reopened_index.verdicts(docs)) == reference_exact_dedup(
        texts
    )


def test_hot_key_is_deduplicated_before_chaining(spark, monkeypatch):
    row_counts = []
    original_chained = exact_dedup._chained
    monkeypatch.setattr(
        exact_dedup,
        "_chained",
        lambda df: row_counts.append(df.count()) or original_chained(df),
    )
    texts = ["boilerplate"] * 300 + ["other", "another"]
    index = HashIndex(Folder.scratch(spark), bucket_bytes=1000)
    index.add(make_corpus(spark, texts))
    assert row_counts == [3]
    assert collect_sorted_rows(
        index.verdicts(make_corpus(spark, texts))
    ) == reference_exact_dedup(texts)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs = make_corpus(
        spark, ["a", "a", "a", "b", "c", "c"], ids=[1, 1, None, 1, None, None]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 1, 1, True),
        *[(1, 1, 3, True)] * 2,
        (None, 1, 3, False),
        *[(None, None, 2, True)] * 2,
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id = 1 OR text = 'c'").distinct()
    )


def test_reads_retained_rows_from_index_unchanged_and_breaks_ties_by_content(spark):
    long_text = "boilerplate " * 50_000
    docs = make_corpus(
        spark, ["", None, *[long_text] * 4, "tie", "tie"], ids=[1, 2, 3, 4, 6, 5, 7, 7]
    ).coalesce(1)
    docs = docs.withColumn(
        "payload", create_map(lit("row"), monotonically_increasing_id())
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        deduped_df
    )
    actual = sorted(
        (row.doc_id, row.text, row.payload["row"]) for row in deduped_df.collect()
    )
    assert actual == [(2, None, 1), (6, long_text, 4), (7, "tie", 7)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_exact_duplicates(make_corpus(spark, []))) == []
