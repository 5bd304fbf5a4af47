"""Jobs that parse, join and nest player records from raw squad rows and stats lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import TEAMS_PER_RECORD
from pitchside.entities.records import strip_names
from pitchside.entities.squads import (
    VISIT_ORDER_COLUMNS,
    join_player_stats,
    get_latest_visit_rows,
    deduplicate_squad_rows,
    parse_profile_columns,
    get_squad_members,
    explode_stats_arrays,
)
from pitchside.entities.teams import deduplicate_teams
from pitchside.functions.dates import parse_birth_date, parse_date
from pitchside.functions.numbers import parse_player_value
from pitchside.functions.text import league_key, strip_to_null
from pitchside.operators.dedup import dedup_first, dedup_latest
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.ordering import number_rows_in_group
from pitchside.operators.reshape import collect_nested
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    LEAGUE_SEASON_KEY,
    PROFILE_FIELDS,
    SEASON_STAT_FIELDS,
)
from pitchside.sources.exports import write_json_records
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir


def parse_squad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the squad rows of all visits into typed player profiles. Rows with malformed values are kept."""
    rows = deduplicate_squad_rows(read_table(spark, data_dir, "squad_rows"))
    parsed_cols = parse_profile_columns() | {
        "date_of_birth": parse_birth_date("birth_text"),
        "foot": strip_to_null("foot"),
        "joined_date": parse_date("joined_text"),
    }
    return rows.withColumns(parsed_cols).select(
        "visit_id", "row_pos", "team_url", *PROFILE_FIELDS
    )


def unpack_stats_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stats page into one row of season stats per player."""
    pages = dedup_first(
        read_table(spark, data_dir, "stats_lists"), ["visit_id"], ["team_url"]
    )
    return explode_stats_arrays(pages).select(
        "visit_id", "player_pos", "team_url", "player_name", *SEASON_STAT_FIELDS
    )


def attach_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's current squad to its latest stats page on player name."""
    rows = read_table(spark, data_dir, "squad_rows")
    members = get_latest_visit_rows(
        rows, "player_name", "player_position", "value_text"
    )
    squads = members.filter(F.col("player_name") != "").select(
        "team_url",
        "player_name",
        "row_pos",
        "player_position",
        parse_player_value("value_text").alias("market_value"),
    )
    pages = dedup_latest(
        read_table(spark, data_dir, "stats_lists"), ["team_url"], VISIT_ORDER_COLUMNS
    )
    return join_player_stats(
        squads, explode_stats_arrays(pages).withColumnRenamed("player_pos", "row_pos")
    )


def nest_squads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write squads as JSON nested by league-season, and return each team's index in that group and its player names."""
    teams = strip_names(
        deduplicate_teams(read_table(spark, data_dir, "team_docs"), ["team_name"])
    )
    valid_teams = teams.filter(
        (F.col("country_name") != "")
        & (F.col("league_name") != "")
        & F.col("season").isNotNull()
    )
    keyed_teams = valid_teams.drop("saved_at").withColumn(
        "league_key", league_key("league_name", "country_name", "season")
    )
    members = get_squad_members(
        read_table(spark, data_dir, "squad_rows"), "player_name"
    ).filter(F.col("player_name") != "")
    squads = collect_nested(
        members, ["team_url"], "row_pos", "players", ["player_name"]
    )
    team_squads = sort_merge_join(
        number_rows_in_group(
            keyed_teams, ["league_key"], FILE_ORDER_COLUMNS, "team_pos"
        ),
        squads,
        "team_url",
        "left",
    )
    team_squads = materialize(
        team_squads.withColumn("players", F.coalesce("players", F.array()))
    )

    chunked = team_squads.withColumn(
        "part", F.floor(F.col("team_pos") / TEAMS_PER_RECORD)
    )
    fields = ["team_pos", "team_name", "team_url", "players"]
    records = collect_nested(
        chunked, ["league_key", "part", *LEAGUE_SEASON_KEY], "team_pos", "teams", fields
    )
    write_json_records(
        records, f"{resolve_output_dir(spark, out_dir, 'nest_squads')}/squads.jsonl"
    )
    return team_squads.select(
        "team_url",
        "league_key",
        "team_pos",
        "team_name",
        F.col("players.player_name").alias("player_names"),
    )
