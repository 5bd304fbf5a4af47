"""Market analytics: value rollups, top players, value changes, transfers, nationalities and careers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.entities.details import read_current_teams
from pitchside.entities.records import parse_metric_columns
from pitchside.entities.squads import get_latest_visit_rows, get_squad_members
from pitchside.entities.teams import deduplicate_teams, get_reported_totals
from pitchside.functions.arrays import compact_strings, sum_present
from pitchside.functions.dates import parse_birth_date, parse_date
from pitchside.functions.numbers import parse_player_value, to_number, sum_or_zero
from pitchside.functions.text import strip_to_null
from pitchside.functions.urls import club_url
from pitchside.operators.correlation import spearman_test
from pitchside.operators.dedup import top_k
from pitchside.operators.joins import lookup
from pitchside.operators.reshape import (
    create_literal_df,
    evaluate_once,
    explode_with_position,
)
from pitchside.schemas import LEAGUE_KEY, LEAGUE_SEASON_KEY
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize

ROLLUP_LEVELS = ("season", "league", "country", "all")
SEASON_FIRST_MONTH = 7
TOP_PLAYERS = 10

_IN_NAMED_LEAGUE = "country_name != '' AND league_name != ''"


def _read_squad_members(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return get_squad_members(read_table(spark, data_dir, "squad_rows"), *fields)


def value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team count, player count and market value by league-season, league and country, with a grand total."""
    teams = get_reported_totals(read_table(spark, data_dir, "team_docs"))
    season_totals = teams.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.count("*").alias("teams"),
        F.sum("squad_size").alias("players"),
        F.sum("total_market").alias("total_market"),
    )
    # A rollup over empty input returns no rows, so add a dummy row with zero teams to guarantee a grand total.
    rollup_totals = (
        season_totals.unionByName(
            create_literal_df(spark, teams=[0]), allowMissingColumns=True
        )
        .rollup(*LEAGUE_SEASON_KEY)
        .agg(
            F.lit(list(ROLLUP_LEVELS))[F.bit_count(F.grouping_id())].alias("level"),
            F.sum("teams").alias("teams"),
            *[sum_or_zero(name).alias(name) for name in ("players", "total_market")],
        )
    )
    return rollup_totals.filter("teams > 0 OR level = 'all'").select(
        "level", *LEAGUE_SEASON_KEY, "teams", "players", "total_market"
    )


def top_players_by_league(
    spark: SparkSession, data_dir: str, *, size: int = TOP_PLAYERS
) -> DataFrame:
    """Return the top ``size`` players by market value in each league-season."""
    members = _read_squad_members(
        spark,
        data_dir,
        *LEAGUE_SEASON_KEY,
        "player_name",
        "player_position",
        "value_text",
    )
    valid_members = members.dropna(subset=LEAGUE_SEASON_KEY).filter(
        F.col("player_name") != ""
    )
    with_value = evaluate_once(
        valid_members, {"market_value": parse_player_value("value_text")}
    ).filter(F.col("market_value") > 0)
    top_players = top_k(
        with_value,
        LEAGUE_SEASON_KEY,
        [F.desc("market_value"), "team_url", "row_pos"],
        size,
    )
    return top_players.select(
        *LEAGUE_SEASON_KEY,
        "place",
        "player_name",
        "player_position",
        "team_url",
        "market_value",
    )


def team_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in each club's total market value."""
    teams = deduplicate_teams(
        read_table(spark, data_dir, "team_docs"), ["total_market"]
    )
    team_seasons = parse_metric_columns(
        teams.filter(
            F.col("team_url").endswith(
                F.concat(F.lit("/"), F.col("season").cast("string"))
            )
        )
    )
    club_window = Window.partitionBy("club_url").orderBy("season")
    previous_value = F.when(
        F.lag("season").over(club_window) + 1 == F.col("season"),
        F.lag("total_market").over(club_window),
    )
    club_seasons = team_seasons.select(
        club_url("team_url").alias("club_url"), "season", "total_market"
    )
    with_previous = club_seasons.withColumn("previous_market", previous_value)
    change = F.col("total_market") - F.col("previous_market")
    return with_previous.withColumns(
        {
            "value_change": change,
            "change_pct": F.try_divide(100 * change, "previous_market"),
        }
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signings made during the squad's season, and their market value, by source club and league."""
    fields = [*LEAGUE_SEASON_KEY, "joined_text", "signed_from", "value_text"]
    members = _read_squad_members(spark, data_dir, *fields).filter(_IN_NAMED_LEAGUE)
    parsed = evaluate_once(
        members,
        {
            "joined": parse_date("joined_text"),
            "signed_from": strip_to_null("signed_from"),
        },
    )
    season_joined = F.year("joined") - (F.month("joined") < SEASON_FIRST_MONTH).cast(
        "int"
    )
    signings = parsed.filter(
        (season_joined == F.col("season")) & F.col("signed_from").isNotNull()
    )
    return signings.groupBy("signed_from", *LEAGUE_KEY).agg(
        F.count("*").alias("signings"),
        F.count_distinct("team_url").alias("teams"),
        sum_or_zero(parse_player_value("value_text")).alias("market_value"),
        F.max("joined").alias("last_joined"),
    )


def nationality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's nationality distribution, splitting a player's weight equally across nationalities."""
    members = _read_squad_members(spark, data_dir, *LEAGUE_KEY, "flags").filter(
        _IN_NAMED_LEAGUE
    )
    nationalities = members.select(
        *LEAGUE_KEY, F.array_distinct(compact_strings("flags")).alias("flags")
    )
    counts = materialize(
        explode_with_position(nationalities, "flags", "place", "nationality")
        .groupBy(*LEAGUE_KEY, "nationality")
        .agg(
            F.count("*").alias("players"),
            F.sum(1 / F.size("flags")).alias("weight"),
            F.count_if(F.col("place") == 0).alias("firsts"),
        )
    )
    league_totals = counts.groupBy(*LEAGUE_KEY).agg(F.sum("firsts").alias("members"))
    derived_columns = {
        "share": F.col("weight") / F.col("members"),
        "is_foreign": F.col("nationality") != F.col("country_name"),
    }
    return (
        lookup(counts, league_totals, LEAGUE_KEY, "inner")
        .withColumns(derived_columns)
        .drop("firsts", "members")
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's seasons, clubs and peak value, keyed by name and birth date as the site has no ID."""
    squad_rows = read_table(spark, data_dir, "squad_rows")
    members = get_latest_visit_rows(
        squad_rows, "season", "player_name", "birth_text", "value_text"
    )
    valid_members = members.filter(
        (F.col("player_name") != "") & F.col("season").isNotNull()
    )
    with_birth_date = evaluate_once(
        valid_members, {"date_of_birth": parse_birth_date("birth_text")}
    ).dropna(subset=["date_of_birth"])
    return with_birth_date.groupBy("player_name", "date_of_birth").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct(club_url("team_url")).alias("clubs"),
        F.max(parse_player_value("value_text")).alias("peak_value"),
        F.min(F.struct(-F.col("season").cast("bigint"), "team_url"))["team_url"].alias(
            "last_team_url"
        ),
    )


def value_vs_table_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between squad value and table position per league-season.

    A negative coefficient means that more valuable squads tend to rank higher in the table.
    """
    teams = read_current_teams(spark, data_dir, "table_position", "market_value")
    metrics = {
        "squad_value": sum_present("players.market_value"),
        "position": to_number("table_position"),
    }
    team_metrics = materialize(
        evaluate_once(teams, metrics).select(*LEAGUE_SEASON_KEY, *metrics).dropna()
    )
    correlations = spearman_test(team_metrics, *metrics, by=LEAGUE_SEASON_KEY)
    return correlations.select(
        *LEAGUE_SEASON_KEY, F.col("n").alias("teams"), F.round("r", 9).alias("rho")
    )
