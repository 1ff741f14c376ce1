"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over their text features. Each class covariance is shrunk towards
the pooled covariance and then towards the diagonal of overall variances, so it stays invertible even with few or nearly
identical examples. Fitting needs only sums, so it aggregates all labelled rows in one pass and collects two small
matrices to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from aisleflow.llm.chunks import limit_arrow_batch_size
from aisleflow.llm.columns import unnest_row, nest_row
from aisleflow.llm.text_statistics import FEATURE_NAMES, text_statistics
from aisleflow.operators.joins import is_small
from aisleflow.session import materialize, temporary_tables

DEFAULT_THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.1
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution. The Cholesky ``factor`` of its covariance is precomputed for all tasks."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant that depends only on the number of dimensions."""
        squared_distances = (
            np.linalg.solve(self.factor, (features - self.mean).T) ** 2
        ).sum(axis=0)
        return -squared_distances / 2 - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier. ``classes`` is ``(bad, good)``, or empty if either had no training examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Null text is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text_statistics(texts)))

        return quality_score(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Labels are deduplicated but documents are not, and a document with both
    labels counts in both classes. If either class has no examples, every text is scored with the smoothed fraction of
    good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling has to lie in [0, 1] and shrinkage in (0, 1]")
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    with temporary_tables(documents.sparkSession):
        partial_sums = _build_training_examples(documents, labels).mapInArrow(
            _sum_moments, "place long, value double"
        )
        for flat_index, value in partial_sums.groupBy("place").sum("value").collect():
            moments.flat[flat_index] = value
    return model_from_moments(moments, pooling, shrinkage)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the quality ``score`` and a ``predicted`` label: 1 if the score is at least ``threshold``, otherwise 0."""
    limit_arrow_batch_size(documents.sparkSession)
    scored = nest_row(documents, score=model.score(col("text")))
    return unnest_row(
        scored.withColumn("predicted", (col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, without adding columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score(col("text")) >= threshold)


def class_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each class's count, sums and sums of products, as the Gram matrix of its features with a leading 1."""
    augmented = np.column_stack([np.ones(len(features)), features])
    return np.array(
        [augmented[labels == label].T @ augmented[labels == label] for label in (0, 1)]
    )


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, ())
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    _, overall = _mean_and_covariance(moments.sum(axis=0))
    diagonal = np.diag(np.diag(overall) + MIN_VARIANCE)
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
        + shrinkage * diagonal
        for cov in covariances
    ]
    return QualityModel(
        prior_log_odds, tuple(map(Gaussian, means, np.linalg.cholesky(shrunk)))
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalized = moments / moments[0, 0]
    mean = normalized[0, 1:]
    return mean, normalized[1:, 1:] - np.outer(mean, mean)


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels, returning ``quality`` and ``text``.

    If the labels are too large to broadcast, return the feature vector ``point`` instead to avoid shuffling the text.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = text_statistics(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(FEATURE_NAMES), features.ravel()
        )

    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    valid_labels = materialize(valid_labels.distinct(), "labels")
    if is_small(valid_labels):
        return (
            documents.select("doc_id", "text")
            .join(broadcast(valid_labels), "doc_id")
            .select("quality", "text")
        )
    doc_features = documents.select("doc_id", extract_features("text").alias("point"))
    return doc_features.join(valid_labels.hint("merge"), "doc_id").select(
        "quality", "point"
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the class moments of one partition.

    Features are extracted from raw text here because a separate UDF would need another Python worker per task.
    """
    moments = np.zeros(2 * (len(FEATURE_NAMES) + 1) ** 2)
    for batch in batches:
        features = (
            text_statistics(batch["text"])
            if "text" in batch.column_names
            else batch["point"].flatten().to_numpy()
        )
        moments += class_moments(
            features.reshape(-1, len(FEATURE_NAMES)), batch["quality"].to_numpy()
        ).ravel()
    yield pa.record_batch({"place": np.arange(len(moments)), "value": moments})
