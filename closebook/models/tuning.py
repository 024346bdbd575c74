"""Feature and penalty selection for linear models, using a time-based validation split of the training period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTIES = (1e-4, 1e-2, 1e-1, 1.0, 10.0)


def select_features_and_penalty(
    dataset_df: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> tuple[list[str], float]:
    """Return the feature subset and ridge penalty with the lowest validation mean squared error.

    The ``period`` column marks rows as ``early`` (training) or ``late`` (validation). ``label`` and ``features`` are
    SQL expressions. Every non-empty feature subset is evaluated with every penalty, using means and covariances from a
    single aggregation. Falls back to all features and the first penalty if either period is empty or the training
    label is constant.
    """
    terms = [*features, label]
    means = F.array(*(F.expr(f"avg({term})") for term in terms))
    covariances = F.array(
        *(F.expr(f"covar_pop({a}, {b})") for a, b in product(terms, terms))
    )
    labeled_df = dataset_df.filter(f"period IS NOT NULL AND ({label}) IS NOT NULL")
    moments = {
        period: (
            np.array(mean, float),
            np.array(covariance, float).reshape(len(terms), -1),
        )
        for period, mean, covariance in labeled_df.groupBy("period")
        .agg(means, covariances)
        .collect()
    }
    if len(moments) < 2 or not moments["early"][1][-1, -1] > 1e-18:
        return list(features), penalties[0]
    (train_mean, train_cov), (validation_mean, validation_cov) = (
        moments["early"],
        moments["late"],
    )

    def compute_validation_mse(candidate: tuple[tuple[int, ...], float]) -> float:
        feature_indices = list(candidate[0])
        penalty = candidate[1]
        feature_cov = train_cov[np.ix_(feature_indices, feature_indices)]
        # Spark penalizes the coefficients of standardized features, relative to the label's standard deviation.
        regularized_cov = feature_cov + np.diag(
            feature_cov.diagonal()
        ) * penalty / np.sqrt(train_cov[-1, -1])
        residual_weights = np.zeros(len(terms))
        residual_weights[feature_indices], residual_weights[-1] = (
            -np.linalg.lstsq(regularized_cov, train_cov[feature_indices, -1])[0],
            1,
        )
        return round(
            residual_weights @ validation_cov @ residual_weights
            + (residual_weights @ (validation_mean - train_mean)) ** 2,
            12,
        )

    subsets = (
        subset
        for size in range(1, len(terms))
        for subset in combinations(range(len(features)), size)
    )
    best_indices, best_penalty = min(
        product(subsets, penalties), key=compute_validation_mse
    )
    return [features[index] for index in best_indices], best_penalty
