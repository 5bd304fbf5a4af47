"""Standardization and PCA, both derived from a single aggregation of means and covariances."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance of non-null columns. A constant column has exactly 0 variance."""

    cols: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, computed as the covariance of the z-scores."""
        scale = np.where(self.std > 0, self.std, 1.0)
        return self.covariance / np.outer(scale, scale)

    @property
    def z_names(self) -> list[str]:
        return [f"z_{name}" for name in self.cols]


def fit_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the ``Moments`` of ``cols`` in one pass. The columns must not contain nulls."""
    n_cols = len(cols)
    upper_indices = np.triu_indices(n_cols)
    n, mean, is_non_constant, upper_covariances = df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in cols]),
        F.array(*[F.min(name) < F.max(name) for name in cols]),
        F.array(*[F.covar_pop(cols[i], cols[j]) for i, j in zip(*upper_indices)]),
    ).first()
    covariance = np.zeros((n_cols, n_cols))
    if n == 0:
        return Moments(tuple(cols), 0, np.zeros(n_cols), covariance)
    if not np.isfinite(upper_covariances).all():
        raise OverflowError(
            f"The variance of one of {', '.join(cols)} is too large for a double."
        )
    covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
    return Moments(
        tuple(cols),
        n,
        np.array(mean),
        covariance * np.outer(is_non_constant, is_non_constant),
    )


def standardize(df: DataFrame, moments: Moments) -> DataFrame:
    """Add a z-score ``z_<col>`` for each column, using the population standard deviation. Constant columns get 0."""
    z_scores = [
        (F.col(name) - float(mean)) / float(std) if std > 0 else F.lit(0.0)
        for name, mean, std in zip(moments.cols, moments.mean, moments.std)
    ]
    return df.withColumns(dict(zip(moments.z_names, z_scores)))


def weighted_sum(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the dot product of ``cols`` and the constant ``weights``."""
    return reduce(
        operator.add,
        [F.col(name) * float(weight) for name, weight in zip(cols, weights)],
    )


def principal_components(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variances in descending order and the principal components of the z-scores as rows.

    Each component's sign is chosen so that its largest absolute loading is positive. Ties go to the earlier column.
    """
    variances, eigenvectors = np.linalg.eigh(moments.correlation)
    axes = eigenvectors.T[::-1]
    max_loading_idx = np.abs(axes).round(12).argmax(axis=1)
    return (
        np.maximum(variances[::-1], 0.0),
        axes * np.sign(axes[np.arange(len(axes)), max_loading_idx])[:, None],
    )


def pca_project(df: DataFrame, moments: Moments, n_components: int = 2) -> DataFrame:
    """Add each component's score as ``pc<i>`` and its explained variance ratio as ``pc<i>_share``, numbered from 1."""
    variances, axes = principal_components(moments)
    total_variance = variances.sum()
    scores = {
        f"pc{i + 1}": weighted_sum(moments.z_names, axes[i])
        for i in range(n_components)
    }
    variance_ratios = {
        f"pc{i + 1}_share": F.lit(
            float(variances[i] / total_variance) if total_variance > 0 else None
        ).cast("double")
        for i in range(n_components)
    }
    return (
        standardize(df, moments)
        .withColumns(scores | variance_ratios)
        .drop(*moments.z_names)
    )
