"""Player data profiling: exact statistics and single-pass, sketch-based approximations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import read_current_players
from pitchside.entities.squads import get_squad_members
from pitchside.functions.dates import parse_birth_date
from pitchside.functions.numbers import parse_height_cm, parse_player_value
from pitchside.functions.text import strip_to_null, strip_columns
from pitchside.operators import profile
from pitchside.operators.correlation import corr_matrix
from pitchside.operators.reshape import evaluate_once, melt
from pitchside.schemas import PLAYER_NUMERIC_FIELDS
from pitchside.sources.tables import read_table

PLAYER_CATEGORIES = (
    "player_position",
    "foot",
    "nationality",
    "current_club",
    "signed_from",
)
VALUE_PERCENTILES = {
    "p10": 0.1,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p99": 0.99,
}


def describe_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency, dispersion, exact quartiles, range, mode and skewness per numeric player field."""
    players = read_current_players(spark, data_dir, *PLAYER_NUMERIC_FIELDS)
    return profile.describe(players, PLAYER_NUMERIC_FIELDS).withColumnRenamed(
        "metric", "field"
    )


def player_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric player fields, in long format for a heat map."""
    players = read_current_players(spark, data_dir, *PLAYER_NUMERIC_FIELDS)
    return corr_matrix(players, PLAYER_NUMERIC_FIELDS).withColumnsRenamed(
        {"x_metric": "x_field", "y_metric": "y_field"}
    )


def player_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per position, foot, nationality and club, ranking the categories by frequency and by name."""
    players = read_current_players(spark, data_dir, *PLAYER_CATEGORIES).select(
        *strip_columns(*PLAYER_CATEGORIES)
    )
    return profile.value_counts(players, PLAYER_CATEGORIES).withColumnRenamed(
        "count", "players"
    )


def player_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the positive market values in each league."""
    members = get_squad_members(
        read_table(spark, data_dir, "squad_rows"), "league_name", "value_text"
    )
    with_value = evaluate_once(
        members.dropna(subset=["league_name"]),
        {"value": parse_player_value("value_text")},
    )
    return profile.quantiles(
        with_value.filter(F.col("value") > 0), ["league_name"], VALUE_PERCENTILES
    )


def approx_player_quartiles(
    spark: SparkSession, data_dir: str, *, error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of the positive market values and heights per position."""
    members = get_squad_members(
        read_table(spark, data_dir, "squad_rows"),
        "player_position",
        "value_text",
        "height_text",
    )
    metrics = {
        "market_value": parse_player_value("value_text"),
        "height_cm": parse_height_cm("height_text"),
    }
    player_metrics = members.filter(F.col("player_position") != "").withColumns(metrics)
    positive_values = melt(player_metrics, list(metrics), ["player_position"]).filter(
        F.col("value") > 0
    )
    return profile.approx_quantiles(
        positive_values, ["player_position", "metric"], profile.QUARTILES, error
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of crawled players per country. The row with a null country is the overall total."""
    key_columns = {
        "country_name": strip_to_null("country_name"),
        "player": F.concat(
            parse_birth_date("birth_text").cast("string"), strip_to_null("player_name")
        ),
    }
    player_rows = evaluate_once(
        read_table(spark, data_dir, "squad_rows"), key_columns
    ).dropna(subset=list(key_columns))
    counts = profile.approx_distinct(player_rows, "country_name", "player")
    return counts.withColumnsRenamed({"rows": "sightings", "distinct": "players"})
