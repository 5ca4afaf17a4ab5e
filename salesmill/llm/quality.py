"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over text statistics. Low-quality text
varies far more than prose, so each class has its own covariance. Fitting takes one aggregation
over all labelled documents, and only two small matrices are collected to the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from salesmill.llm.arrays import to_list_array
from salesmill.llm.corpus import valid_text
from salesmill.llm.tasks import map_column
from salesmill.llm.text_statistics import FEATURE_NAMES, measure

NUM_FEATURES = len(FEATURE_NAMES)
MIN_VARIANCE = 1e-4


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector, the only input needed to score."""
    return docs.select("doc_id", _statistics_column().alias("statistics"))


def _statistics_column() -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            measure(texts).ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
        )

    return map_column(valid_text(), extract_features, "array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute the log density from the Mahalanobis distance, up to a shared constant."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class QualityModel:
    """Two class Gaussians and their prior odds. Without ``classes``, every score is the prior."""

    log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.6,
        shrinkage: float = 0.01,
    ) -> "QualityModel":
        """Fit the model on :func:`document_statistics` and ``(doc_id, quality)`` labels of 0 or 1.

        Each covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
        own diagonal by ``shrinkage``. Labels that are null, have no id or conflict are ignored,
        and duplicates count once. If either class has no examples, the model falls back to the
        smoothed class priors.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("pooling and shrinkage must be from 0 to 1")
        counts, means, covariances = _compute_class_moments(statistics, labels)
        log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(log_odds, None)
        pooled = np.average(covariances, axis=0, weights=counts)

        def build_gaussian(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
            blended = (1 - pooling) * covariance + pooling * pooled
            diagonal = np.diag(shrinkage * blended.diagonal() + MIN_VARIANCE)
            return Gaussian(
                mean, np.linalg.cholesky((1 - shrinkage) * blended + diagonal)
            )

        return cls(log_odds, tuple(map(build_gaussian, means, covariances)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column) -> Column:
        """Apply :meth:`probabilities` to a column of feature vectors."""

        def score_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    vectors.flatten().to_numpy().reshape(-1, NUM_FEATURES)
                )
            )

        return map_column(statistics, score_batch, "double")

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, without a shuffle."""
        return docs.filter(self.score(_statistics_column()) >= threshold)


def _compute_class_moments(
    statistics: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return the counts, means and covariances of classes 0 and 1."""
    quality = col("quality").cast("int")
    valid_labels = (
        labels.filter(isnotnull("doc_id") & quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .filter(col("label") == col("highest"))
    )
    feature_pairs = list(combinations_with_replacement(range(NUM_FEATURES), 2))
    mean_sql = ", ".join(f"avg(statistics[{i}])" for i in range(NUM_FEATURES))
    product_sql = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in feature_pairs
    )
    by_class = (
        statistics.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .groupBy("label")
    )
    moments = by_class.agg(
        F.count("*"), expr(f"array({mean_sql})"), expr(f"array({product_sql})")
    )

    counts = np.zeros(2)
    means = np.zeros((2, NUM_FEATURES))
    products = np.zeros((2, NUM_FEATURES, NUM_FEATURES))
    rows, columns = np.array(feature_pairs).T
    for label, count, mean, product in moments.collect():
        counts[label], means[label] = count, mean
        products[label, rows, columns] = products[label, columns, rows] = product
    return counts, means, products - means[:, :, None] * means[:, None, :]
