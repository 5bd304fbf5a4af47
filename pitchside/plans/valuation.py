"""Regression models for team and player market value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import explode_players, read_current_teams
from pitchside.entities.teams import get_complete_teams
from pitchside.functions.numbers import nan_to_null, to_number
from pitchside.functions.text import format_metric
from pitchside.operators.regression import LinearModel, fit_linear, regression_metrics
from pitchside.operators.sampling import SEED, train_test_split
from pitchside.schemas import FILE_ORDER_COLUMNS, TEAM_METRICS
from pitchside.sources.exports import write_json_records, write_table
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently

FEATURES = ("squad_size", "avg_age", "foreigners_num", "avg_market")
TARGET = "total_market"

_IS_TEST = "split = 'test'"
_IS_TRAIN = "split = 'train'"

# Market value rises until a peak age and then declines. The distance from the peak is capped at _MAX_YEARS_FROM_PEAK.
_PEAK_AGE = 26
_MAX_YEARS_FROM_PEAK = 16


def split_teams(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the complete teams."""
    teams = get_complete_teams(read_table(spark, data_dir, "team_docs"))
    return train_test_split(
        teams.select(*FILE_ORDER_COLUMNS), FILE_ORDER_COLUMNS, seed=seed
    )


def fit_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total market value on the other four metrics over all complete teams and return the coefficients."""
    return fit_linear(
        get_complete_teams(read_table(spark, data_dir, "team_docs")), FEATURES, TARGET
    ).terms(spark)


def predict_with_holdout(teams: DataFrame, seed: int = SEED) -> DataFrame:
    """Split complete ``teams``, fit on the training set, and return ``actual`` and ``predicted`` for every team."""
    split_df = train_test_split(
        teams.select(*FILE_ORDER_COLUMNS, *TEAM_METRICS), FILE_ORDER_COLUMNS, seed=seed
    )
    model = fit_linear(split_df.filter(_IS_TRAIN), FEATURES, TARGET, unique=False)
    return split_df.select(
        *FILE_ORDER_COLUMNS,
        "split",
        F.col(TARGET).alias("actual"),
        model.predict().alias("predicted"),
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute ``mse`` and ``r2`` on the test set."""
    return regression_metrics(predictions.filter(_IS_TEST), "actual", "predicted")


def evaluate_market_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Train on 80% of the teams, evaluate on the rest, and write the metrics and actual vs. predicted chart data."""
    out_dir = resolve_output_dir(spark, out_dir, "evaluate_market_model")
    predictions = predict_with_holdout(
        get_complete_teams(read_table(spark, data_dir, "team_docs")), seed
    )
    metrics = materialize(evaluate_holdout(predictions))
    formatted_metrics = metrics.select(
        *[format_metric(name).alias(name) for name in metrics.columns]
    )
    target_range = predictions.agg(
        F.struct(
            F.min("actual").alias("target_min"), F.max("actual").alias("target_max")
        )
    )
    test_predictions = predictions.filter(_IS_TEST).withColumn(
        "ends", target_range.scalar()
    )
    chart_df = test_predictions.select(
        *FILE_ORDER_COLUMNS, "actual", "predicted", "ends.*"
    )
    run_concurrently(
        spark,
        lambda: write_json_records(formatted_metrics, f"{out_dir}/model_scores"),
        lambda: write_table(chart_df, f"{out_dir}/charts/actual_against_predicted"),
    )
    return predictions.withColumns(
        {f"test_{name}": metrics.select(name).scalar() for name in metrics.columns}
    )


def score_latest_season(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on earlier seasons, then return predictions and residuals for the latest season's teams."""
    model_path = (
        f"{resolve_output_dir(spark, out_dir, 'score_latest_season')}/market_model"
    )
    docs = read_table(spark, data_dir, "team_docs").dropna(subset=["season"])
    teams = materialize(
        get_complete_teams(docs, ["team_name"]).select(
            *FILE_ORDER_COLUMNS, "season", "team_name", *TEAM_METRICS
        )
    )
    latest_season = F.lit(teams.agg(F.max("season")).first()[0])
    fit_linear(teams.filter(F.col("season") < latest_season), FEATURES, TARGET).save(
        spark, model_path
    )
    actual = F.col(TARGET)
    predicted = LinearModel.load(spark, model_path).predict()
    score_columns = {
        "actual": actual,
        "predicted": predicted,
        "residual": actual - predicted,
    }
    return (
        teams.filter(F.col("season") == latest_season)
        .withColumns(score_columns)
        .drop(*TEAM_METRICS)
    )


def _has_valuation_inputs(player: Column) -> Column:
    return (
        (nan_to_null(player["market_value"]) > 0)
        & player["age"].isNotNull()
        & player["minutes_played"].isNotNull()
    )


def _build_player_features() -> dict[str, Column]:
    """Build capped or log-scaled features to limit the effect of outlier ages and counts on predictions."""
    years_from_peak = F.least(
        F.abs(F.col("age").cast("double") - _PEAK_AGE), F.lit(_MAX_YEARS_FROM_PEAK)
    )
    return {
        "age_curve": years_from_peak * years_from_peak,
        "log_national_players": F.log1p(F.greatest("national_players_num", F.lit(0))),
    }


def player_value_model(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Predict a player's log market value from age, minutes played and the team's national player count.

    The train/test split is by team, so the test set measures performance on unseen clubs.
    """
    input_columns = ["age", "minutes_played", "national_players_num"]
    teams = read_current_teams(spark, data_dir, "market_value", *input_columns)
    teams = teams.select(
        *FILE_ORDER_COLUMNS,
        to_number("national_players_num").alias("national_players_num"),
        "players",
    )
    valid_teams = teams.filter(
        F.col("national_players_num").isNotNull()
        & F.exists("players", _has_valuation_inputs)
    )
    players = explode_players(
        train_test_split(valid_teams, FILE_ORDER_COLUMNS, seed=seed)
    )
    features = _build_player_features()
    valid_players = players.filter(
        _has_valuation_inputs(F.struct("market_value", "age", "minutes_played"))
    )
    valid_players = valid_players.withColumns(
        {"actual": F.log("market_value"), **features}
    )
    model = fit_linear(
        valid_players.filter(_IS_TRAIN),
        [*input_columns, *features],
        "actual",
        unique=False,
    )
    return valid_players.select(
        *FILE_ORDER_COLUMNS,
        "player_pos",
        "split",
        "actual",
        model.predict().alias("predicted"),
    )
