"""Tests that evaluate ML models on held-out journeys and guard against temporal data leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, median, when

from tests.comparison import collect_sorted_rows
from tests.made_up import DESTINATION, HUB, at, write_tables
from waybill.learning import queries
from waybill.learning.predictors import (
    QUALITY_REPORT_FILE,
    LatenessPredictor,
    TransitTimePredictor,
)
from waybill.learning.queries import TRAINING_SPLIT
from waybill.learning.unusual_journeys import bin_features, fit_profile, score_journeys
from waybill.models.star import StarSchema
from waybill.sources.folder import Folder


def area_under_roc(scored_df):
    holdout_pdf = scored_df.dropna().toPandas()
    is_late = holdout_pdf.was_late.astype(bool)
    n_late = is_late.sum()
    n_on_time = (~is_late).sum()
    return (
        holdout_pdf.late_probability.rank()[is_late].sum() - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.55), ("large_sample_dir", 0.65)]
)
def test_late_delivery_model_meets_minimum_auc(spark, request, tables, least_area):
    scored_df = queries.late_delivery_model(spark, request.getfixturevalue(tables))
    assert scored_df.where("(late_probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    assert area_under_roc(scored_df) >= least_area


@pytest.mark.parametrize(
    ("tables", "greatest_ratio"), [("sample_dir", 1.05), ("large_sample_dir", 0.95)]
)
def test_transit_time_mae_is_within_allowed_ratio_of_median_baseline(
    spark, request, tables, greatest_ratio
):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = queries.transit_time_model(spark, data_dir).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted_hours)
        & (predictions_pdf.predicted_hours > 0)
    ).all()

    train_df = StarSchema.over(spark, data_dir).fct_parcel_journey.where(
        col("delivered_ts") < TRAINING_SPLIT
    )
    median_hours = (
        train_df.where("total_transit_hours > 0")
        .agg(median("total_transit_hours"))
        .first()[0]
    )
    holdout_pdf = predictions_pdf[predictions_pdf.actual_hours > 0]
    model_mae, baseline_mae = (
        (holdout_pdf.actual_hours - pred).abs().mean()
        for pred in (holdout_pdf.predicted_hours, median_hours)
    )
    assert model_mae <= greatest_ratio * baseline_mae


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, sample_dir
):
    star = StarSchema.over(spark, sample_dir)
    is_after_split = col("delivered_ts") >= TRAINING_SPLIT
    flipped_labels_df = star.fct_parcel_journey.withColumn(
        "is_on_time", col("is_on_time") != is_after_split
    )
    baseline_predictor, flipped_predictor = (
        LatenessPredictor(Folder.scratch(spark)) for _ in range(2)
    )
    scored_df = baseline_predictor.train(star, TRAINING_SPLIT)
    flipped_predictor.train(
        StarSchema(star.landing, fct_parcel_journey=flipped_labels_df), TRAINING_SPLIT
    )

    rescored_df = LatenessPredictor(flipped_predictor.folder).predict(
        star, TRAINING_SPLIT
    )
    columns = ("parcel_id", "late_probability")
    assert dict(collect_sorted_rows(rescored_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(scored_df, *columns)), abs=1e-6
    )
    assert baseline_predictor.folder.read_json(QUALITY_REPORT_FILE)[
        "area_under_roc"
    ] == pytest.approx(area_under_roc(scored_df), abs=0.01)


def test_new_parcels_get_predictions_with_little_or_no_training_data(
    spark, carrier, tmp_path
):
    carrier.ship_daily(range(9))
    carrier.ship(
        "unheard of",
        day=80,
        steps=2,
        service_level="drone",
        weight_kg=None,
        destination_gln=None,
    )
    star = StarSchema.over(spark, write_tables(tmp_path, **carrier.landed()))
    for split, probability, hours in ((at(0), 0.5, 48), (TRAINING_SPLIT, 0, 26)):
        for predictor_cls, expected in (
            (LatenessPredictor, probability),
            (TransitTimePredictor, hours),
        ):
            folder = Folder.scratch(spark)
            predictions_df = (
                predictor_cls(folder)
                .train(star, split)
                .where("parcel_id = 'unheard of'")
            )
            assert collect_sorted_rows(predictions_df) == [
                ("unheard of", pytest.approx(expected), None)
            ]
            assert (folder / "model").exists() == (split == TRAINING_SPLIT)


def test_transit_time_model_learns_rare_depot_despite_high_cardinality(
    spark, carrier, tmp_path
):
    carrier.ship("past", day=0)
    carrier.ship("new", day=84)
    source = StarSchema.over(spark, write_tables(tmp_path, **carrier.landed()))
    # 2,500 depots with three journeys each, plus one slow depot with only two.
    depots_expr = "concat(flatten(array_repeat(sequence(1, 2500), 3)), array(0, 0))"
    journeys_df = source.fct_parcel_journey.withColumn(
        "depot", expr(f"explode({depots_expr})")
    ).withColumns(
        {
            "origin_location__fk": expr("string(depot)"),
            "total_transit_hours": expr("if(depot = 0, 500.0D, 26)"),
        }
    )
    star = StarSchema(source.landing, fct_parcel_journey=journeys_df)
    predictions_df = TransitTimePredictor(Folder.scratch(spark)).train(
        star, TRAINING_SPLIT
    )
    median_prediction_by_actual = dict(
        predictions_df.groupBy("actual_hours").agg(median("predicted_hours")).collect()
    )
    assert median_prediction_by_actual[500] > 1.01 * median_prediction_by_actual[26]


def test_late_arriving_scans_do_not_change_point_in_time_features(
    spark, carrier, tmp_path
):
    carrier.ship_daily(range(4))
    before_rows = collect_sorted_rows(
        queries.point_in_time_features(
            spark, write_tables(tmp_path / "before", **carrier.landed())
        )
    )
    carrier.scan("P3", "returned", HUB, happened=at(3, 7), accepted=at(9))
    carrier.scan("P2", "delivered", DESTINATION, happened=at(2, 7), accepted=at(9))
    after_df = queries.point_in_time_features(
        spark, write_tables(tmp_path / "after", **carrier.landed())
    )
    assert collect_sorted_rows(after_df) == before_rows


def test_injected_anomalies_get_highest_scores_and_report_main_reason(
    spark, sample_dir
):
    journeys_df = StarSchema.over(spark, sample_dir).fct_parcel_journey.checkpoint()
    typical_row = (
        queries.journey_anomaly_scores(spark, sample_dir)
        .orderBy("anomaly_score", "parcel_id")
        .first()
    )
    assert not typical_row.is_unusual

    is_injected = col("parcel_id") == typical_row.parcel_id
    outlier_values = {
        "scan_count": 100_000,
        "hub_dwell_hours": 5_000.0,
        "first_mile_hours": -5_000.0,
    }
    injected_df = journeys_df.withColumns(
        {
            name: when(is_injected, value).otherwise(col(name))
            for name, value in outlier_values.items()
        }
    )
    scored_df = score_journeys(
        bin_features(injected_df), fit_profile(bin_features(journeys_df))
    )
    assert collect_sorted_rows(
        scored_df.where(is_injected), "is_unusual", "main_reason"
    ) == [(True, "scan_count")]
    assert scored_df.count() == journeys_df.count()
    assert scored_df.where("is_unusual").count() <= 0.011 * journeys_df.count()
