"""P-values for hypothesis tests, computed with the Commons Math library bundled with Spark.

These functions are intended for aggregated data with one row per test.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def _regularized_incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function, returning null if any argument is null."""
    double_args = [arg.cast("double") for arg in (x, a, b)]
    beta_value = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        *double_args
    )
    probability = (
        F.when(x <= 0, 0.0).when(x >= 1, 1.0).otherwise(beta_value.cast("double"))
    )
    return F.when(
        (x + a + b).isNotNull(),
        F.when(probability < MIN_P_VALUE, 0.0).otherwise(probability),
    )


def f_test_p_value(statistic: Column, between_df: Column, within_df: Column) -> Column:
    """Return the upper-tail probability of the F distribution."""
    return _regularized_incomplete_beta(
        F.try_divide(within_df, within_df + between_df * statistic),
        within_df / 2,
        between_df / 2,
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` pairs (t-test with ``n - 2`` degrees of freedom)."""
    return _regularized_incomplete_beta((1 - r) * (1 + r), (n - 2) / 2, F.lit(0.5))
