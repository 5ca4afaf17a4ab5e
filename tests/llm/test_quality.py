"""Test the quality classifier against the closed-form posterior and on held-out labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from salesmill.llm import queries
from salesmill.llm.quality import MIN_VARIANCE, NUM_FEATURES, QualityModel
from tests.support import make_df


def fit_quality_model(spark, features, labels, **options):
    features_df = make_df(
        spark, "doc_id long, statistics array<double>", list(enumerate(features))
    )
    return QualityModel.fit(
        features_df, make_df(spark, "doc_id long, quality int", labels), **options
    )


def test_scores_match_posterior_of_two_regularised_gaussians(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0.3, 1.5, (30, NUM_FEATURES)),
        rng.normal(0, 1, (70, NUM_FEATURES)),
    ]
    features = np.concatenate([*class_samples, np.full((2, NUM_FEATURES), 99.0)])
    labels = [(doc_id, int(doc_id >= 30)) for doc_id in range(100)]
    labels += [labels[0], (100, 0), (100, 1), (101, None), (None, 1)]
    model = fit_quality_model(
        spark, features.tolist(), labels, pooling=0.25, shrinkage=0.5
    )

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        blended_cov = 0.75 * class_cov + 0.25 * (
            0.3 * class_covs[0] + 0.7 * class_covs[1]
        )
        covariance = (
            blended_cov + np.diag(blended_cov.diagonal())
        ) / 2 + MIN_VARIANCE * np.eye(NUM_FEATURES)
        centred = features[:100] - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        scale = (len(samples) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(scale * np.exp(-mahalanobis_sq / 2))
    assert model.probabilities(features[:100]) == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    features = np.eye(2, NUM_FEATURES)
    assert fit_quality_model(spark, features.tolist(), labels).probabilities(
        features
    ) == pytest.approx(score)


def test_held_out_recall_is_high_for_each_class(spark, test_data):
    scores = queries.quality_scores(spark, str(test_data / "sf0.01")).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(test_data / "sf0.01/labels.parquet")
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
        >= 0.95
    ).all()
