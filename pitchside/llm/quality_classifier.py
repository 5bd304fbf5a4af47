"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality text is homogeneous while low-quality text varies widely, so the classes differ in covariance as much as
in mean. Each class is modelled as a separate Gaussian over transformed text statistics. Spark aggregates the moments
of all labelled rows, and only those sums (a few dozen values per class) are collected to the driver. Scoring then
runs on the executors.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import unique_column_name
from pitchside.llm.rows import row_key
from pitchside.llm.text_statistics import (
    mean_word_length,
    text_quality_ratios,
    text_statistics,
)
from pitchside.operators.joins import lookup

# Variance given to a feature that is constant across the labelled rows.
_VARIANCE_FLOOR = 1e-4


def quality_features(stats: Column) -> list[Column]:
    """Apply variance-stabilising transforms to ``text_statistics``: log for sizes, arcsine square root for ratios."""
    ratios = [F.asin(F.sqrt(ratio)) for ratio in text_quality_ratios(stats).values()]
    return [F.log1p(stats.n_words), F.log(mean_word_length(stats)), *ratios]


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class. The covariance is factorised once and stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "ClassDensity":
        return cls(mean, np.tril(np.linalg.inv(np.linalg.cholesky(covariance))))

    def log_density(self, features: list[Column]) -> Column:
        """Return the log density up to a shared constant: -(squared Mahalanobis distance + log determinant) / 2."""
        centred = [
            feature - mean for feature, mean in zip(features, self.mean.tolist())
        ]
        squared_terms = [
            F.pow(
                reduce(
                    operator.add,
                    [value * weight for value, weight in zip(centred, row) if weight],
                ),
                2,
            )
            for row in self.whitener.tolist()
        ]
        return (
            float(np.log(np.diag(self.whitener)).sum())
            - reduce(operator.add, squared_terms) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of label 1, plus the densities of labels 0 and 1 if both occur in the training data."""

    prior_log_odds: float
    densities: tuple[ClassDensity, ...]

    def score(self, features: list[Column]) -> Column:
        """Return the posterior probability of label 1."""
        log_odds = F.lit(self.prior_log_odds)
        if self.densities:
            negative, positive = self.densities
            log_odds += positive.log_density(features) - negative.log_density(features)
        return 1 / (1 + F.exp(-log_odds))


def fit_quality_model(
    labelled_df: DataFrame,
    features: list[Column],
    label: str,
    pooling: float = 0.2,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit one Gaussian per class on all rows whose ``label`` is 0 or 1.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards a diagonal matrix
    of the overall variances by ``shrinkage``. Shrinkage keeps it invertible however few rows the class has.
    """
    n_features = len(features)
    upper_idx = np.triu_indices(n_features)
    sums = F.array(*[F.sum(feature) for feature in features])
    product_sums = F.array(
        *[F.sum(features[i] * features[j]) for i, j in zip(*upper_idx)]
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    second_moments = np.zeros((2, n_features, n_features))
    class_stats = (
        labelled_df.filter(F.col(label).isin(0, 1))
        .groupBy(label)
        .agg(F.count("*"), sums, product_sums)
    )
    for class_id, count, feature_sum, product_sum in class_stats.collect():
        counts[class_id], means[class_id] = count, np.divide(feature_sum, count)
        second_moments[class_id][upper_idx] = second_moments[class_id].T[upper_idx] = (
            np.divide(product_sum, count)
        )

    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, ())
    weights = counts / counts.sum()
    class_covs = second_moments - means[:, :, None] * means[:, None, :]
    pooled_cov = np.tensordot(weights, class_covs, 1)
    diagonal_cov = np.diag(
        np.diag(pooled_cov) + weights @ (means - weights @ means) ** 2 + _VARIANCE_FLOOR
    )
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled_cov
    ) + shrinkage * diagonal_cov
    return QualityModel(prior_log_odds, tuple(map(ClassDensity.of, means, covariances)))


def _with_features(
    docs: DataFrame, text: str, features_col: str
) -> tuple[DataFrame, list[Column]]:
    """Return ``docs`` with a feature array in ``features_col``, along with a column for each element.

    The ``explode`` generator makes Spark evaluate the features only once.
    """
    stats_df = docs.withColumn(features_col, text_statistics(text))
    features = quality_features(F.col(features_col))
    features_df = stats_df.withColumn(
        features_col, F.explode(F.array(F.array(*features)))
    )
    return features_df, [F.col(features_col)[i] for i in range(len(features))]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    output: str = "score",
) -> DataFrame:
    """Fit a model on all ``labels`` and add the probability of label 1 to ``docs`` as ``output``.

    The score depends only on the text, which is never truncated. Null text is scored as empty text.
    Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate labels and rows count once,
    and a document with both labels counts towards both classes. If either class is missing, every score is the
    fraction of label 1 with add-one smoothing, which is 0.5 when there are no labels.

    Every row is returned regardless of its id, and empty input gives empty output. Other columns pass through, except
    that an existing ``output`` column is overwritten.
    """
    label_flags = [
        F.bool_or(F.col(label).cast("int") == value).alias(f"is_{value}")
        for value in (0, 1)
    ]
    doc_labels = labels.groupBy(F.col(doc_id).alias("id")).agg(*label_flags)
    texts = docs.select(
        row_key(doc_id, text).alias("key"),
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
    )
    features_df, features = _with_features(
        lookup(texts, doc_labels, ["id"], "inner"), "text", "features"
    )
    classes = F.explode(
        F.array(*[F.when(F.col(f"is_{value}"), value) for value in (0, 1)])
    )
    model = fit_quality_model(
        features_df.drop("text").distinct().withColumn("label", classes),
        features,
        "label",
    )

    features_df, features = _with_features(
        docs, text, features_col := unique_column_name(docs, "features")
    )
    return features_df.withColumn(output, model.score(features)).drop(features_col)
