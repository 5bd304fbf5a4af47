"""One-way analysis of variance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.distributions import f_test_p_value
from pitchside.operators.reshape import create_literal_df, melt
from pitchside.workspace import materialize


def anova(df: DataFrame, cols: Sequence[str], group_col: str) -> DataFrame:
    """Test whether the mean of each ``metric`` in ``cols`` differs across the non-null values of ``group_col``.

    A single scan aggregates each group to its size, mean and sum of squares. The grand means, one row per
    column, are then broadcast-joined to those aggregates.
    """
    is_constant = F.min("value") == F.max("value")
    group_stats = materialize(
        melt(df.dropna(subset=[group_col]), cols, [group_col])
        .groupBy("metric", group_col)
        .agg(
            F.count("*").alias("size"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.var_pop("value") * F.count("*"))
            .alias("squares"),
        )
        .drop(group_col)
    )
    size, mean = F.col("size"), F.col("mean")
    grand_mean = F.when(F.min(mean) == F.max(mean), F.min(mean)).otherwise(
        F.sum(size * mean) / F.sum(size)
    )
    grand_means = group_stats.groupBy("metric").agg(grand_mean.alias("grand_mean"))
    sums_of_squares = (
        group_stats.join(F.broadcast(grand_means), "metric")
        .unionByName(
            create_literal_df(df.sparkSession, metric=cols), allowMissingColumns=True
        )
        .groupBy("metric")
        .agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("n"),
            F.count(size).alias("groups"),
            F.sum(size * (mean - F.col("grand_mean")) ** 2).alias("ss_between"),
            F.sum("squares").alias("ss_within"),
        )
    )
    dof_between = F.col("groups") - 1
    dof_within = F.col("n") - F.col("groups")
    f_statistic = F.try_divide(
        F.try_divide("ss_between", dof_between), F.try_divide("ss_within", dof_within)
    )
    results = sums_of_squares.withColumn("f_statistic", f_statistic)
    return results.withColumn(
        "p_value", f_test_p_value(F.col("f_statistic"), dof_between, dof_within)
    )
