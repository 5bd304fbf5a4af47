"""Team detail records: select the latest version of each team and extract its players."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.entities.records import strip_names
from pitchside.functions.numbers import nan_to_null, parse_money, to_int
from pitchside.operators.dedup import dedup_latest
from pitchside.operators.reshape import flatten, normalize_column_names
from pitchside.operators.screening import filter_accepted, apply_rules
from pitchside.schemas import TEAM_KEY
from pitchside.sources.tables import read_table

SAVE_ORDER = ("saved_at", "doc_id", "pos")

# Maximum number of teams per record in nested exports, regardless of the size of the league-season.
TEAMS_PER_RECORD = 64

# Schema of the team store that runs merge into. Only crawled teams have a ``team_url``.
STORED_TEAM_SCHEMA = schemas.saved(
    schemas.record(
        pos=schemas.INT,
        season=schemas.INT,
        **schemas.string_fields(
            [*schemas.LEAGUE_KEY, *schemas.HEADER_FIELDS, "saved_name", "team_url"]
        ),
        players=schemas.records(**schemas.PLAYER_TYPES),
    )
)


def _has_team_key() -> Column:
    has_names = (
        (F.col("country_name") != "")
        & (F.col("league_name") != "")
        & (F.col("team_name") != "")
    )
    return F.coalesce(has_names & F.col("season").isNotNull(), F.lit(False))


def validate_team_keys(teams: DataFrame) -> DataFrame:
    """Strip names and set ``reason`` on rows with an incomplete team key. ``saved_name`` keeps the raw team name."""
    return apply_rules(
        strip_names(teams.withColumn("saved_name", F.col("team_name"))),
        {"no_identity": ~_has_team_key()},
    )


def explode_team_details(docs: DataFrame) -> DataFrame:
    """Explode detail records into one row per saved team and apply ``validate_team_keys``."""
    return validate_team_keys(flatten(docs, "teams"))


def get_latest_team_records(entries: DataFrame) -> DataFrame:
    """Return the latest valid record for each team key in the output of ``explode_team_details``."""
    return dedup_latest(filter_accepted(entries), TEAM_KEY, SAVE_ORDER)


def get_current_teams(docs: DataFrame) -> DataFrame:
    """Return the latest record for each team, with its players still nested."""
    return get_latest_team_records(explode_team_details(docs))


def parse_header_metrics() -> list[Column]:
    """Parse the team header metrics as numbers. The transfer record is a signed amount in euros."""
    int_columns = [
        to_int(name).alias(name) for name in ("table_position", "national_players_num")
    ]
    return [
        *int_columns,
        parse_money("current_transfer_record").alias("transfer_record"),
    ]


def explode_players(teams: DataFrame) -> DataFrame:
    """Return one row per player, with the team's columns and the player's array index in ``player_pos``."""
    players = normalize_column_names(flatten(teams, "players", pos="player_pos"))
    return players.withColumns(
        {
            name: nan_to_null(name)
            for name in ("market_value", "ppg")
            if name in players.columns
        }
    )


def read_current_teams(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the current teams from ``data_dir``, pruning the nested schema to the given header and player ``fields``."""
    return get_current_teams(
        read_table(spark, data_dir, "detail_docs", nested=["team_name", *fields])
    )


def read_current_players(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the players of the teams returned by ``read_current_teams``."""
    return explode_players(read_current_teams(spark, data_dir, *fields))
