"""Features and predictions from a folder of landing tables. Models are saved to a scratch folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.learning.point_in_time import features_after_labelling
from waybill.learning.predictors import LatenessPredictor, TransitTimePredictor
from waybill.learning.unusual_journeys import fit_and_score
from waybill.models.star import StarSchema
from waybill.sources.folder import Folder

TRAINING_SPLIT = datetime(2026, 8, 10, tzinfo=UTC)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's features as of 12 hours after label creation, keyed without its tracking number."""
    return features_after_labelling(StarSchema.over(spark, data_dir))


def late_delivery_model(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_SPLIT
) -> DataFrame:
    """Predict, at label creation, the probability of late delivery for each parcel since the split."""
    return LatenessPredictor(Folder.scratch(spark)).train(
        StarSchema.over(spark, data_dir), split
    )


def transit_time_model(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_SPLIT
) -> DataFrame:
    """Predict, at collection, the transit time in hours for each parcel since the split."""
    return TransitTimePredictor(Folder.scratch(spark)).train(
        StarSchema.over(spark, data_dir), split
    )


def journey_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's anomaly score relative to all journeys, and its top contributing feature."""
    return fit_and_score(StarSchema.over(spark, data_dir).fct_parcel_journey)
