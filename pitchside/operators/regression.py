"""Ordinary least squares with an intercept, solved from a covariance matrix aggregated in Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.features import fit_moments, weighted_sum
from pitchside.operators.reshape import create_literal_df

INTERCEPT = "intercept"

# Features are treated as collinear if their correlation matrix has a relative singular value below this.
_RANK_TOLERANCE = 1e-12
_TERM_SCHEMA = "term string, coefficient double, n bigint, r2 double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model. ``coefficients`` holds the intercept and each feature's slope, all None if there is no fit."""

    coefficients: dict[str, float | None]
    n: int
    r2: float | None

    def predict(self) -> Column:
        """Return the prediction for each row, or null if there is no fit."""
        slopes = dict(self.coefficients)
        intercept = slopes.pop(INTERCEPT)
        if intercept is None:
            return F.lit(None).cast("double")
        return weighted_sum(list(slopes), list(slopes.values())) + intercept

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term."""
        terms_df = create_literal_df(
            spark, term=self.coefficients.keys(), coefficient=self.coefficients.values()
        )
        return terms_df.select(
            "term",
            F.col("coefficient").cast("double"),
            F.lit(self.n).cast("bigint").alias("n"),
            F.lit(self.r2).cast("double").alias("r2"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.terms(spark).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        terms = spark.read.schema(_TERM_SCHEMA).parquet(path).collect()
        return cls(
            {row.term: row.coefficient for row in terms}, terms[0].n, terms[0].r2
        )


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, unique: bool = True
) -> LinearModel:
    """Regress ``target`` on ``features`` in one pass. The columns must not contain nulls.

    With constant or collinear features the solution is not unique, and all coefficients are None. If
    ``unique`` is False, the solution with the minimum-norm standardized coefficients is returned instead.
    """
    moments = fit_moments(df, [*features, target])
    feature_corr = moments.correlation[:-1, :-1]
    target_corr = moments.correlation[:-1, -1]
    weights, _, rank, _ = np.linalg.lstsq(
        feature_corr, target_corr, rcond=_RANK_TOLERANCE
    )
    if moments.n == 0 or (unique and rank < len(features)):
        return LinearModel(dict.fromkeys([INTERCEPT, *features]), moments.n, None)
    feature_std = moments.std[:-1]
    target_std = moments.std[-1]
    slopes = weights * target_std / np.where(feature_std > 0, feature_std, 1.0)
    intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
    r2 = min(1.0, float(weights @ target_corr)) if target_std > 0 else None
    return LinearModel(
        {INTERCEPT: float(intercept), **dict(zip(features, slopes.tolist()))},
        moments.n,
        r2,
    )


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with the mean squared error ``mse`` and ``r2``, which is null if ``actual`` is constant."""
    residual = F.col(actual) - F.col(predicted)
    mse = F.avg(residual * residual)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return df.agg(mse.alias("mse"), r2.alias("r2"))
