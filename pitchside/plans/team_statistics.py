"""Descriptive statistics and hypothesis tests on team entries. Entries are not deduplicated."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from pitchside.entities.teams import parse_team_entries
from pitchside.operators import correlation
from pitchside.operators.anova import anova
from pitchside.operators.ordering import average_ranks
from pitchside.operators.profile import describe_groups, iqr_outliers
from pitchside.operators.reshape import melt
from pitchside.schemas import FILE_ORDER_COLUMNS, TEAM_METRICS
from pitchside.sources.tables import read_table

COMPARED_METRICS = ("avg_market", "foreigners_num", "squad_size", "avg_age")
MARKET_VALUES = ("avg_market", "total_market")


def unpivot_league_metrics(teams: DataFrame) -> DataFrame:
    """Unpivot ``COMPARED_METRICS`` of parsed team entries to long format, dropping entries with a null league name."""
    return melt(
        teams.dropna(subset=["league_name"]),
        COMPARED_METRICS,
        ["league_name"],
        keep_nulls=True,
    )


def league_squad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and standard deviation of four squad and market value metrics per league."""
    teams = parse_team_entries(
        read_table(spark, data_dir, "team_docs"), metrics=COMPARED_METRICS
    )
    group_cols = ["league_name", "metric"]
    return describe_groups(unpivot_league_metrics(teams), group_cols).select(
        *group_cols, "n", "mean", "median", "std"
    )


def team_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams outside the IQR fences of each metric."""
    teams = parse_team_entries(read_table(spark, data_dir, "team_docs"), ["team_name"])
    outliers = iqr_outliers(teams, TEAM_METRICS).withColumnRenamed("value", "figure")
    outlier_cols = ["figure", "lower_fence", "upper_fence", "side"]
    return outliers.select(
        "metric", *FILE_ORDER_COLUMNS, "team_name", "league_name", *outlier_cols
    )


def league_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA to test whether the mean of each team metric differs between leagues."""
    teams = parse_team_entries(read_table(spark, data_dir, "team_docs"))
    return anova(teams, TEAM_METRICS, "league_name").withColumnRenamed(
        "groups", "leagues"
    )


def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and p-value for every pair of team metrics."""
    teams = parse_team_entries(read_table(spark, data_dir, "team_docs"))
    return correlation.pearson_test(teams, list(combinations(TEAM_METRICS, 2)))


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between average and total market value, with its p-value."""
    teams = parse_team_entries(
        read_table(spark, data_dir, "team_docs"), metrics=MARKET_VALUES
    )
    return correlation.spearman_test(teams, *MARKET_VALUES).withColumnRenamed(
        "r", "rho"
    )


def team_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by average and by total market value, assigning ties their average rank."""
    teams = parse_team_entries(
        read_table(spark, data_dir, "team_docs"), metrics=MARKET_VALUES
    )
    return average_ranks(
        teams.select(*FILE_ORDER_COLUMNS, *MARKET_VALUES).dropna(), MARKET_VALUES
    )
