"""Tests that compare the skew-tolerant operators with naive reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id, struct

from tests.comparison import floyd_warshall, collect_sorted_rows
from waybill.operators import sizing
from waybill.operators.frames import create_literal_df
from waybill.operators.latest import (
    first_per_key,
    latest_per_key,
    deduplicate_within_batches,
)
from waybill.operators.ordered import (
    with_previous_row,
    with_running_totals,
    with_sequence,
)
from waybill.operators.percentiles import (
    lower_median,
    percentile,
    build_ranked_histogram,
)
from waybill.operators.salted_join import salted_join
from waybill.operators.selective_join import selective_join
from waybill.operators.shortest_paths import find_cheapest_routes
from waybill.session import session_defaults

pytestmark = pytest.mark.usefixtures("as_if_large")

ORDER_COLUMNS = ["value", "id"]
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key, null keys, null values and many ties."""
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 5 + [f"k{i}" for i in range(20)]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(-20, 60)]), i) for i in range(1500)
    ]
    return (
        create_literal_df(spark, rows, "key string, value int, id bigint")
        .repartition(3)
        .checkpoint()
    )


def max_partition_fraction(df):
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .group_by("task")
        .aggregate([([], "count_all")])
    )
    return max(sizes["count_all"].to_pylist()) / sum(sizes["count_all"].to_pylist())


def test_latest_and_first_per_key_return_whole_rows(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("a", None, "undated")]
    df = create_literal_df(spark, versions, "key string, at int, value string")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at"])) == [("a", 2, None)]
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        ("a", None, "undated")
    ]


def test_deduplicates_within_batches_without_losing_distinct_values(skewed):
    deduplicated_rows = collect_sorted_rows(
        deduplicate_within_batches(skewed.select("key"))
    )
    assert set(deduplicated_rows) == set(collect_sorted_rows(skewed, "key"))
    assert deduplicated_rows.count(("hot",)) == 3


def test_previous_row_matches_window_lag(skewed):
    expected_df = skewed.withColumn(
        "previous",
        lag(struct(*ORDER_COLUMNS)).over(
            Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
        ),
    )
    assert collect_sorted_rows(
        with_previous_row(skewed, ["key"], ORDER_COLUMNS)
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_window_sum(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("id").over(window.orderBy(*ORDER_COLUMNS)), F.sum("id").over(window)
    )
    assert collect_sorted_rows(
        with_running_totals(skewed, ["key"], ORDER_COLUMNS, ["id"])
    ) == collect_sorted_rows(expected_df)


def test_sequence_is_gapless_at_max_slices(spark):
    row_count = sizing.MAX_SLICES * sizing.PIECE_ROWS
    numbered_df = with_sequence(
        spark.range(row_count).selectExpr("-id AS rank"), ["rank"]
    )
    is_correct = f"sequence_no = rank + {row_count} AND sequence_length = {row_count}"
    assert numbered_df.filter(is_correct).count() == row_count


def test_hot_key_is_spread_across_partitions(spark, skewed):
    keys_df = skewed.select("key").distinct().checkpoint()
    with session_defaults(spark, NO_AQE_OR_BROADCAST_CONF):
        assert max_partition_fraction(skewed.join(keys_df, "key")) > 0.7
        assert (
            max_partition_fraction(salted_join(skewed, keys_df, "key", spread_by="id"))
            < 0.45
        )
        assert (
            max_partition_fraction(with_previous_row(skewed, ["key"], ORDER_COLUMNS))
            < 0.45
        )


def test_percentiles_are_exact(skewed):
    values_by_key = defaultdict(list)
    for key, value in collect_sorted_rows(
        skewed.filter("value IS NOT NULL"), "key", "value"
    ):
        values_by_key[key].append(value)
    agg_exprs = [
        lower_median("value"),
        *(percentile("value", quantile) for quantile in (0.0, 0.5, 0.95, 1.0)),
    ]
    actual = (
        build_ranked_histogram(skewed, ["key"], "value", band_width=7)
        .groupBy("key")
        .agg(*agg_exprs)
        .collect()
    )
    assert len(actual) == len(values_by_key)
    for key, median, *percentiles in actual:
        assert median == sorted(values_by_key[key])[(len(values_by_key[key]) - 1) // 2]
        assert percentiles == pytest.approx(
            np.percentile(values_by_key[key], [0, 50, 95, 100])
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("k1", 2), ("absent", 3)], "key string, partner int"
    )
    assert collect_sorted_rows(
        salted_join(skewed, lookup_df, "key", "id", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_selective_join_matches_regular_join_above_and_below_broadcast_threshold(
    skewed, monkeypatch, how, broadcast_rows
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", broadcast_rows)
    join_keys = ["key", "value"]
    keys_df = skewed.filter("id < 60").select(*join_keys).distinct().checkpoint()
    assert collect_sorted_rows(
        selective_join(skewed, keys_df, join_keys, how)
    ) == collect_sorted_rows(skewed.join(keys_df, join_keys, how))


def test_cheapest_routes_handle_zero_cost_cycles_ties_and_long_chains(spark):
    chain = [(node, node + 1, 1) for node in range(8)]
    edges = [
        *chain,
        (0, 8, 9),
        (0, 2, 2),
        (3, 3, 1),
        (20, 21, 0),
        (21, 20, 0),
        (21, 0, 5),
    ]
    routes_df = find_cheapest_routes(
        create_literal_df(spark, edges, "origin int, destination int, cost bigint")
    )
    assert collect_sorted_rows(routes_df) == floyd_warshall(edges)
