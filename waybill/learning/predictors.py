"""Two predictions made at the start of a journey: whether it will be late, and how long it will take.

Both are regularised linear models over categorical features such as ``service=express`` that are known
at prediction time. Feature hashing covers every category in a network of any size without a vocabulary.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    unix_seconds,
    weekday,
)

from waybill.functions.clock import SECONDS_PER_HOUR, hours_between, utc_date
from waybill.functions.columns import aliased_exprs
from waybill.models.star import StarSchema
from waybill.operators.sizing import broadcast_if_small
from waybill.session import reliable_checkpoint
from waybill.sources.folder import Folder

log = logging.getLogger(__name__)

QUALITY_REPORT_FILE = "held_out_quality.json"
_TRAINING_METADATA_FILE = "training.json"

# Prior strength in journeys. It is divided by the training set size, so regularisation weakens with more data.
PRIOR_JOURNEYS = 10

_FEATURE_EXPRS = {
    "service": "service_level",
    "weight": "weight_band",
    "origin": "origin_location__fk",
    "destination": "destination_location__fk",
    "countries": "origin_country, destination_country",
    "hour": "start_hour",
    "weekday": "start_weekday",
    "weekday_service": "start_weekday, service_level",
    "weekday_shift": "start_weekday, start_hour DIV 3",
    "shift_service": "start_hour DIV 3, service_level",
    "half_days_to_promise": "floor(least(greatest(hours_to_promise, -12), 240) / 12)",
}


@dataclass(frozen=True)
class Predictor(ABC):
    """Base class for models that are saved to a new ``folder`` in training and always loaded from it to predict."""

    folder: Folder

    # The milestone column that gives the prediction time. Features never use later scans.
    moment: ClassVar[str]
    # Names of the prediction and observed outcome columns, and the SQL expression for the outcome.
    predicted: ClassVar[str]
    outcome: ClassVar[str]
    outcome_sql: ClassVar[str]
    # SQL expression for the label; null excludes a journey from training.
    label_sql: ClassVar[str]
    # Fallback prediction when there is no training data.
    uninformed: ClassVar[float]

    @abstractmethod
    def _estimator(self, reg_param: float) -> Estimator:
        """Return the estimator that fits ``label`` on ``features``."""

    @abstractmethod
    def _prediction(self) -> Column:
        """Return the predicted value from the fitted model's output columns."""

    @abstractmethod
    def _quality(
        self, holdout_df: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        """Compute evaluation metrics for the held-out journeys that have a ``label``."""

    def train(self, star: StarSchema, split: datetime) -> DataFrame:
        """Train on journeys delivered before ``split`` and return predictions for those starting at or after it.

        Evaluation metrics are logged and saved alongside the model.
        """
        journeys = reliable_checkpoint(self._described(star))
        train_df = journeys.filter(
            (greatest("moment", "delivered_ts") < split) & isnotnull("label")
        )
        train_count = train_df.count()
        if train_count:
            encoder = HashingTF(inputCol="traits", outputCol="features", binary=True)
            stages = [encoder, self._estimator(PRIOR_JOURNEYS / train_count)]
            Pipeline(stages=stages).fit(train_df.select("traits", "label")).save(
                (self.folder / "model").path
            )
        self.folder.write_json(
            _TRAINING_METADATA_FILE,
            {"split": split.isoformat(), "journeys": train_count},
        )

        predictions = reliable_checkpoint(self._scored(journeys, split))
        metrics = self._quality(predictions.filter("label IS NOT NULL"), train_df)
        log.info("%s on held-out journeys: %s", self.predicted, metrics)
        self.folder.write_json(QUALITY_REPORT_FILE, metrics)
        return predictions.drop("label")

    def predict(self, star: StarSchema, since: datetime) -> DataFrame:
        """Return predictions for the journeys whose prediction time is at or after ``since``."""
        return self._scored(self._described(star), since).drop("label")

    def _described(self, star: StarSchema) -> DataFrame:
        journeys = star.fct_parcel_journey.withColumn(
            "moment", col(self.moment)
        ).filter("moment IS NOT NULL")
        for role in ("origin", "destination"):
            countries = star.dim_location.selectExpr(
                f"location__sk AS {role}_location__fk", f"country AS {role}_country"
            )
            journeys = journeys.join(
                broadcast_if_small(countries), f"{role}_location__fk", "left"
            )
        derived_cols = {
            "start_weekday": weekday(utc_date("moment")),
            "start_hour": pmod(floor(unix_seconds("moment") / SECONDS_PER_HOUR), 24),
            "hours_to_promise": hours_between("moment", "promised_delivery_ts"),
            self.outcome: F.expr(self.outcome_sql),
        }
        features_sql = ", ".join(
            f"concat('{name}=', string(struct({expr})))"
            for name, expr in _FEATURE_EXPRS.items()
        )
        return journeys.withColumns(derived_cols).select(
            "parcel_id",
            "moment",
            "delivered_ts",
            self.outcome,
            *aliased_exprs(traits=f"array({features_sql})", label=self.label_sql),
        )

    def _scored(self, journeys: DataFrame, since: datetime) -> DataFrame:
        metadata = self.folder.read_json(_TRAINING_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(
                f"no model has been trained into {self.folder.path}"
            )
        scoring_df = journeys.filter(col("moment") >= since)
        if metadata["journeys"]:
            scoring_df = PipelineModel.load((self.folder / "model").path).transform(
                scoring_df
            )
            prediction = self._prediction()
        else:
            log.warning(
                "there was no journey to learn from; predicting %s for all",
                self.uninformed,
            )
            prediction = lit(self.uninformed)
        return scoring_df.select(
            "parcel_id", prediction.alias(self.predicted), self.outcome, "label"
        )


class LatenessPredictor(Predictor):
    """Predicts, at label creation, the probability that a parcel misses its promised delivery time."""

    moment = "label_created_ts"
    predicted = "late_probability"
    outcome = "was_late"
    outcome_sql = "if(is_delivered, NOT is_on_time, NULL)"
    label_sql = "double(was_late)"
    uninformed = 0.5

    def _estimator(self, reg_param: float) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=reg_param, standardization=False, tol=1e-3
        )

    def _prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def _quality(
        self, holdout_df: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        outcome_count, late_count = holdout_df.agg(
            count("*"), count_if("was_late")
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=self.predicted)
        auc = evaluator.evaluate(holdout_df) if 0 < late_count < outcome_count else None
        return {"outcomes": outcome_count, "late": late_count, "area_under_roc": auc}


class TransitTimePredictor(Predictor):
    """Predicts, at collection, a parcel's transit time in hours.

    The target is log-transformed, which keeps predictions positive and near the median of a
    long-tailed distribution.
    """

    moment = "collected_ts"
    predicted = "predicted_hours"
    outcome = "actual_hours"
    outcome_sql = "total_transit_hours"
    label_sql = "if(actual_hours > 0, ln(actual_hours), NULL)"
    uninformed = 48.0
    shortest_hours, longest_hours = 0.1, 24.0 * 365

    def _estimator(self, reg_param: float) -> Estimator:
        return LinearRegression(
            solver="l-bfgs", regParam=reg_param, standardization=False, tol=1e-3
        )

    def _prediction(self) -> Column:
        lower_bound = lit(math.log(self.shortest_hours))
        upper_bound = lit(math.log(self.longest_hours))
        return exp(least(greatest("prediction", lower_bound), upper_bound))

    def _quality(
        self, holdout_df: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        train_median = train_df.agg(percentile_approx("actual_hours", 0.5)).scalar()
        metric_exprs = aliased_exprs(
            outcomes="count(*)",
            mean_absolute_error="avg(abs(predicted_hours - actual_hours))",
            error_of_training_median="avg(abs(usual_hours - actual_hours))",
        )
        return (
            holdout_df.withColumn("usual_hours", train_median)
            .agg(*metric_exprs)
            .first()
            .asDict()
        )


PREDICTORS: dict[str, type[Predictor]] = {
    "lateness": LatenessPredictor,
    "transit-time": TransitTimePredictor,
}
