"""League and team reports in long format, with columns ``section``, ``item``, ``measure`` and ``figure``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.leagues import parse_league_entries
from pitchside.entities.teams import parse_team_entries
from pitchside.functions.columns import as_column
from pitchside.functions.text import format_metric
from pitchside.operators.anova import anova
from pitchside.operators.correlation import corr_matrix, spearman_test, with_p_value
from pitchside.operators.features import fit_moments
from pitchside.operators.profile import (
    describe,
    describe_groups,
    iqr_outliers,
    null_counts,
)
from pitchside.operators.reshape import create_literal_df, melt, union_all
from pitchside.plans.segments import (
    MEMBER_NAME_COLUMNS,
    profile_clusters,
    with_clusters,
)
from pitchside.plans.team_statistics import MARKET_VALUES, unpivot_league_metrics
from pitchside.plans.valuation import TARGET, predict_with_holdout, evaluate_holdout
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    LEAGUE_FIELDS,
    LEAGUE_METRICS,
    LEAGUE_SEASON_KEY,
    TEAM_FIELDS,
    TEAM_METRICS,
)
from pitchside.sources.exports import write_table
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently, store

REPORT_COLUMNS = ("section", "item", "measure", "figure")

# For the sections built from a data profile, map each measure name to its source column.
_DESCRIBE_MEASURES = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "max": "maximum",
}
_SKEWNESS_MEASURES = {"skew": "skewness"}
_RANGE_MEASURES = {"min": "minimum", "max": "maximum", "range": "value_range"}
_SUMMARY_MEASURES = {name: name for name in ("mean", "median", "mode", "std")}
_LEAGUE_STATS = ["mean", "median", "std"]
_CORRELATION_TEST_MEASURES = {"r": "r", "p": "p_value"}

_TEAM_OVERVIEW_SECTIONS = (
    "describe",
    "nulls",
    "skewness",
    "correlation",
    "anova",
    "pearson",
    "spearman",
)


def _report_row(
    section_name: str, item: Column | str, measure: Column | str, figure: Column | str
) -> list[Column]:
    exprs = (
        F.lit(section_name),
        as_column(item).cast("string"),
        as_column(measure),
        as_column(figure).cast("double"),
    )
    return [expr.alias(column) for expr, column in zip(exprs, REPORT_COLUMNS)]


def section(
    name: str, df: DataFrame, item: Column | str, measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot ``df`` into a report section with one row per input row and measure."""
    value_cols = [
        F.col(column).cast("double").alias(measure)
        for measure, column in measures.items()
    ]
    long_df = df.withColumn("item", as_column(item)).unpivot(
        ["item"], value_cols, "measure", "figure"
    )
    return long_df.select(*_report_row(name, "item", "measure", "figure"))


def write_report(sections: Sequence[DataFrame], path: str) -> DataFrame:
    """Overwrite the report at ``path``, partitioned by section. Sections may have additional columns."""
    return write_table(union_all(sections), path, ["section"])


def _entry_id() -> Column:
    return F.concat_ws(":", *FILE_ORDER_COLUMNS)


def _null_counts_section(entries: DataFrame, cols: Sequence[str]) -> DataFrame:
    return section(
        "nulls", null_counts(entries, cols), "field", {"count": "null_count"}
    )


def _correlation_section(matrix: DataFrame) -> DataFrame:
    return matrix.select(*_report_row("correlation", "x_metric", "y_metric", "r"))


def write_league_report(league_docs: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the league report.

    Outlier rows include all columns of the league entry, and summary rows include the formatted value as ``text``.
    """
    entry_cols = ["country_name", *LEAGUE_FIELDS]
    leagues = materialize(
        parse_league_entries(league_docs, ["league_name", "league_url"]).select(
            *FILE_ORDER_COLUMNS, *entry_cols
        )
    )
    profile = materialize(describe(leagues, LEAGUE_METRICS))
    sections = [
        section("describe", profile, "metric", _DESCRIBE_MEASURES),
        _null_counts_section(leagues, entry_cols),
        section("skewness", profile, "metric", _SKEWNESS_MEASURES),
        _correlation_section(corr_matrix(leagues, LEAGUE_METRICS)),
        section("range", profile, "metric", _RANGE_MEASURES),
        section("summary", profile, "metric", _SUMMARY_MEASURES).withColumn(
            "text", format_metric("figure")
        ),
        iqr_outliers(leagues, LEAGUE_METRICS, profile).select(
            *_report_row("outliers", "metric", _entry_id(), "value"), *entry_cols
        ),
    ]
    return write_report(sections, f"{out_dir}/reports/leagues")


def _profile_sections(teams: DataFrame) -> list[DataFrame]:
    """Build the overall and per-league profile sections.

    Overall statistics are computed as an extra group with a null ``league_name``, so both share a single sort.
    """
    metrics = ["season", *TEAM_METRICS]
    placeholders = create_literal_df(teams.sparkSession, metric=metrics)
    long_df = union_all(
        [unpivot_league_metrics(teams), melt(teams, metrics), placeholders]
    )
    group_stats = materialize(describe_groups(long_df, ["league_name", "metric"]))
    overall_stats = group_stats.filter(F.col("league_name").isNull())
    league_stats = group_stats.dropna(subset="league_name").unpivot(
        ["league_name", "metric"], _LEAGUE_STATS, "measure", "figure"
    )
    return [
        section("describe", overall_stats, "metric", _DESCRIBE_MEASURES),
        _null_counts_section(teams, [*LEAGUE_SEASON_KEY, *TEAM_FIELDS]),
        section(
            "skewness",
            overall_stats.filter(F.col("metric") != "season"),
            "metric",
            _SKEWNESS_MEASURES,
        ),
        league_stats.select(
            *_report_row(
                "league_stats",
                "league_name",
                F.concat_ws(":", "metric", "measure"),
                "figure",
            )
        ),
    ]


def _moment_sections(teams: DataFrame) -> list[DataFrame]:
    """Build the correlation, Pearson and ANOVA sections. The Pearson test reuses the matrix to avoid another scan."""
    (x_metric, y_metric), matrix = MARKET_VALUES, materialize(
        corr_matrix(teams, TEAM_METRICS)
    )
    pearson = with_p_value(
        matrix.filter((F.col("x_metric") == x_metric) & (F.col("y_metric") == y_metric))
    )
    return [
        _correlation_section(matrix),
        section("pearson", pearson, "x_metric", _CORRELATION_TEST_MEASURES),
        section(
            "anova",
            anova(teams, [x_metric], "league_name"),
            "metric",
            {"f": "f_statistic", "p": "p_value"},
        ),
    ]


def _cluster_sections(complete_teams: DataFrame) -> list[DataFrame]:
    clustered = with_clusters(complete_teams, fit_moments(complete_teams, TEAM_METRICS))
    profiles = materialize(profile_clusters(clustered))
    return [
        section(
            "cluster_means", profiles, "cluster", {name: name for name in TEAM_METRICS}
        ),
        section("cluster_sizes", profiles, "cluster", {"teams": "teams"}),
        clustered.select(
            *_report_row("cluster_members", _entry_id(), F.lit("cluster"), "cluster"),
            *MEMBER_NAME_COLUMNS,
        ),
    ]


def _regression_sections(complete_teams: DataFrame) -> list[DataFrame]:
    scores = evaluate_holdout(predict_with_holdout(complete_teams))
    return [section("regression", scores, F.lit(TARGET), {"mse": "mse", "r2": "r2"})]


def write_team_report(team_docs: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the team report. The input is parsed once, and each analysis reads only the columns it needs."""
    parsed = parse_team_entries(team_docs, ["team_name", "team_url"])
    teams = store(parsed.select(*FILE_ORDER_COLUMNS, *LEAGUE_SEASON_KEY, *TEAM_FIELDS))
    complete_teams = teams.dropna(subset=TEAM_METRICS)
    section_groups = run_concurrently(
        teams.sparkSession,
        lambda: _profile_sections(teams),
        lambda: _moment_sections(teams),
        lambda: [
            section(
                "spearman",
                spearman_test(teams, *MARKET_VALUES),
                F.lit(MARKET_VALUES[0]),
                _CORRELATION_TEST_MEASURES,
            )
        ],
        lambda: _cluster_sections(complete_teams),
        lambda: _regression_sections(complete_teams),
    )
    return write_report(
        [df for group in section_groups for df in group], f"{out_dir}/reports/teams"
    )


def league_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    leagues: str | None = None,
) -> DataFrame:
    """Run the full league analysis: summary statistics, null counts, skewness, correlations, ranges and outliers."""
    docs = read_table(spark, data_dir, "league_docs", leagues)
    return write_league_report(
        docs, resolve_output_dir(spark, out_dir, "league_report")
    ).select(*REPORT_COLUMNS)


def team_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    teams: str | None = None,
) -> DataFrame:
    """Run the full team analysis and return the profile and hypothesis test sections.

    League statistics, clusters and model scores are written to the report but not returned.
    """
    docs = read_table(spark, data_dir, "team_docs", teams)
    report = write_team_report(docs, resolve_output_dir(spark, out_dir, "team_report"))
    return report.filter(F.col("section").isin(*_TEAM_OVERVIEW_SECTIONS)).select(
        *REPORT_COLUMNS
    )
