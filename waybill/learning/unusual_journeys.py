"""Anomaly scores for detecting outlier journeys that rule-based checks miss.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is
binned, and a bin's score is the log ratio of the feature's largest bin count to that bin's count.
A journey's score is the sum over its features, so it can be attributed to individual features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, map_from_arrays, when

from waybill.functions.columns import aliased_exprs
from waybill.models.journeys import DURATIONS
from waybill.operators.percentiles import percentile, build_ranked_histogram
from waybill.session import reliable_checkpoint

ANOMALY_FRACTION = 0.01

_PRE_DELIVERY_TIMESTAMPS = "label_created_ts, collected_ts, hub_arrival_ts, hub_departure_ts, out_for_delivery_ts"
# A feature that is not known yet is null and contributes zero to the score.
ANOMALY_FEATURES = {
    **{name: name for name in DURATIONS},
    "hours_past_promise": "greatest(unix_seconds(last_scan_ts) - unix_seconds(promised_delivery_ts), 0) / 3600",
    "delivery_attempts": "nullif(delivery_attempts, 0)",
    "scan_count": "scan_count",
    "missed_milestones": f"if(is_delivered, size(filter(array({_PRE_DELIVERY_TIMESTAMPS}), ts -> ts IS NULL)), NULL)",
}


def bin_features(journeys: DataFrame) -> DataFrame:
    """Return each journey's bin per feature. Log-scale bins keep the number of bins small for any data."""
    bin_exprs = {
        name: f"int(sign({expr}) * ceil(3 * log1p(abs({expr}))))"
        for name, expr in ANOMALY_FEATURES.items()
    }
    return journeys.select("parcel_id", "service_level", *aliased_exprs(**bin_exprs))


def fit_profile(binned: DataFrame) -> DataFrame:
    """Return the score (``surprise``) per ``trait`` and ``bin``. A null bin holds the score for unseen bins."""
    counts = (
        binned.unpivot([], list(ANOMALY_FEATURES), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
    )
    max_counts = counts.groupBy("trait").agg(*aliased_exprs(commonest="max(count)"))
    bin_scores = counts.join(max_counts, "trait").selectExpr(
        "trait", "bin", "ln(commonest / count) AS surprise"
    )
    return bin_scores.union(max_counts.selectExpr("trait", "NULL", "ln(2 * commonest)"))


def score_journeys(binned: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each journey's ``anomaly_score`` and top contributing feature, flagging the top ``ANOMALY_FRACTION``."""
    # Safe to collect: the profile's size is bounded by the number of bins, not the number of journeys.
    profile_rows = profile.collect()

    def score_feature(feature: str) -> Column:
        bin_scores = {
            row.bin: row.surprise for row in profile_rows if row.trait == feature
        }
        unseen_score = bin_scores.pop(None, 0.0)
        score_map = map_from_arrays(
            lit(list(bin_scores)).cast("array<int>"), lit(list(bin_scores.values()))
        )
        return when(isnull(feature), 0.0).otherwise(
            coalesce(score_map[col(feature)], lit(unseen_score))
        )

    feature_scores = binned.withColumns(
        {name: score_feature(name) for name in ANOMALY_FEATURES}
    )
    contributions = ", ".join(
        f"named_struct('surprise', {name}, 'trait', '{name}')"
        for name in ANOMALY_FEATURES
    )
    scored = reliable_checkpoint(
        feature_scores.selectExpr(
            "parcel_id",
            "service_level",
            f"round({' + '.join(ANOMALY_FEATURES)}, 6) AS anomaly_score",
            f"if(anomaly_score > 0, greatest({contributions}).trait, NULL) AS main_reason",
        )
    )
    histogram = build_ranked_histogram(scored, [], "anomaly_score", band_width=0.01)
    threshold = histogram.agg(percentile("anomaly_score", 1 - ANOMALY_FRACTION))
    return scored.withColumn("is_unusual", col("anomaly_score") > threshold.scalar())


def fit_and_score(journeys: DataFrame) -> DataFrame:
    """Fit the profile on all journeys and score each journey against it."""
    binned = reliable_checkpoint(bin_features(journeys))
    return score_journeys(binned, fit_profile(binned))
