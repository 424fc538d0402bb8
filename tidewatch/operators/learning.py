"""Lightweight models that are trained on the cluster and applied as native column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from tidewatch.session import cached

# Round fitted parameters to this many decimals so that scores do not depend on task completion order.
DECIMALS = 6


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, reg_param: float = 0.003
) -> Column:
    """Fit a logistic regression for the boolean ``label`` and return a probability expression over ``features``.

    Returns a constant probability if the training data does not contain both classes.
    """
    training = df.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    with cached(training):
        total_count, positive_count = training.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, total_count):
            return lit((positive_count + 1) / (total_count + 2))
        # With few features, this solver needs far fewer passes over the data than a gradient method.
        model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
            training
        )
    log_odds = _weighted_sum(features, model.coefficients) + round(
        model.intercept, DECIMALS
    )
    return F.round(1 / (1 + exp(-log_odds)), DECIMALS)


def fit_kmeans(
    points: DataFrame,
    features: Sequence[Column],
    weight: Column,
    k: int,
    n_init: int = 2,
) -> Column:
    """Fit k-means to distinct, weighted ``points`` and return an expression for the nearest centroid's index.

    Keeps the lowest-cost model of ``n_init`` runs. Clusters are indexed from 0 by the sum of centroid coordinates.
    """
    training = points.select(_assemble_features(features), weight.alias("weight"))
    with cached(training):
        k = min(k, training.count())
        if k < 2:
            return lit(0)
        # The default initialisation favours distant points regardless of weight, and can waste a cluster on an outlier.
        k_means = KMeans(
            k=k, weightCol="weight", initMode="random", maxIter=100, tol=0.01
        )
        models = [k_means.setSeed(seed).fit(training) for seed in range(n_init)]
    centroids = sorted(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        key=sum,
    )
    distances = [
        sum((feature - float(coord)) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    ]
    candidates = (
        struct(distance.alias("distance"), lit(i).alias("number"))
        for i, distance in enumerate(distances)
    )
    return array_min(array(*candidates))["number"]


@dataclass(frozen=True)
class GaussianProfile:
    """The mean and covariance of named features over inlier rows."""

    features: Mapping[str, Column]
    mean: np.ndarray
    covariance: np.ndarray

    def distance(self) -> Column:
        """Return each row's Mahalanobis distance, which is large for unusual values or combinations of values."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        return sqrt(
            sum(_weighted_sum(self._deviations(), row) ** 2 for row in whitening)
        )

    def most_unusual_feature(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance))
        z_scores = (
            struct(
                (F.abs(deviation) / float(stddev)).alias("size"),
                lit(name).alias("name"),
            )
            for name, deviation, stddev in zip(
                self.features, self._deviations(), stddevs
            )
        )
        return array_max(array(*z_scores))["name"]

    def _deviations(self) -> list[Column]:
        return [
            feature - round(float(mean), DECIMALS)
            for feature, mean in zip(self.features.values(), self.mean)
        ]


def fit_gaussian_profile(
    df: DataFrame, features: Mapping[str, Column], min_variance: float = 0.02
) -> GaussianProfile:
    """Fit a multivariate Gaussian for unsupervised anomaly detection.

    Outliers would mask themselves by inflating the covariance, so the model is refitted without the outliers
    found by an initial fit. ``min_variance`` keeps a nearly constant feature from dominating.
    """
    initial_fit = _fit_moments(df, features, min_variance)
    return _fit_moments(
        df.where(initial_fit.distance() <= math.sqrt(len(features)) + 2),
        features,
        min_variance,
    )


def _fit_moments(
    df: DataFrame, features: Mapping[str, Column], min_variance: float
) -> GaussianProfile:
    columns = list(features.values())
    num_features = len(features)
    means = array(*(zeroifnull(avg(column)) for column in columns))
    covariances = array(
        *(
            zeroifnull(covar_pop(a, b))
            for a, b in combinations_with_replacement(columns, 2)
        )
    )
    mean, upper_triangle = df.agg(means, covariances).first()
    upper = np.zeros((num_features, num_features))
    upper[np.triu_indices(num_features)] = upper_triangle
    return GaussianProfile(
        features,
        np.array(mean),
        upper + np.triu(upper, 1).T + min_variance * np.eye(num_features),
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def _weighted_sum(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    factors = (round(float(weight), DECIMALS) for weight in weights)
    return sum(
        (column * factor for column, factor in zip(columns, factors) if factor),
        lit(0.0),
    )
