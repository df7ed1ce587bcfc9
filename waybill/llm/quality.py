"""A gradient-boosted tree classifier for document quality, using only whole-text statistics as features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from waybill.llm.batches import (
    binary_column,
    flat_values,
    map_batches,
    ship_library,
    chunk_text_batches,
)
from waybill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from waybill.llm.storage import materialize, sample_by_hash
from waybill.llm.text_statistics import compute_text_statistics
from waybill.operators import sizing

ACCEPTANCE_THRESHOLD = 0.5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier to predict ``labels.quality`` from document text, joining on ``doc_id``.

    The trees are fitted on at most ``max_training_rows`` labelled rows, sampled by a hash of ``doc_id``.
    Only their features are collected to the driver. Labels other than 0 and 1 are ignored, and duplicate
    labels resolve to the minimum. If there are no valid labels, every text scores 0.5.
    """
    valid_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = (
        sample_by_hash(valid_labels, "doc_id", 2 * max_training_rows)
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        sizing.broadcast_if_few_rows(sampled, max_training_rows), "doc_id"
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            feature_matrix = _extract_features(chunk["text"])
            features = binary_column(
                feature_matrix.ravel(),
                np.full(len(feature_matrix), feature_matrix.shape[1]),
            )
            yield pa.record_batch({"features": features, "quality": chunk["quality"]})

    # Duplicate ids can fan out the join, so reapply the limit in a deterministic order.
    featurized = map_batches(
        labelled, featurize_batches, "features BINARY, quality INT"
    )
    examples = (
        featurized.orderBy(xxhash64("features"), "quality")
        .limit(max_training_rows)
        .toArrow()
    )
    num_features = _extract_features(pa.array([""])).shape[1]
    feature_matrix = flat_values(examples["features"].combine_chunks(), np.float32)[
        0
    ].reshape(-1, num_features)
    return fit_forest(feature_matrix, examples["quality"].to_numpy(), params)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row; ``predicted`` is 1 when the score is at least 0.5.

    Null text is scored as an empty string, and identical texts get the same score regardless of other columns.
    Null and duplicate ids pass through, and empty input gives empty output.
    """
    texts = sizing.repartition_if_small(documents.select("doc_id", "text"))
    scored = texts.select("doc_id", _score(texts, model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Drop rows that score below ``ACCEPTANCE_THRESHOLD``. Preserves all columns and does not shuffle."""
    return documents.filter(_score(documents, model) >= ACCEPTANCE_THRESHOLD)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.stack(list(compute_text_statistics(texts).values()), axis=1).astype(
        np.float32
    )


def _score(documents: DataFrame, model: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(_extract_features(chunk["text"]))
                    for chunk in chunks
                ]
            )
        )

    ship_library(documents.sparkSession.sparkContext)
    return arrow_udf(score_batch, "double")(documents["text"])
