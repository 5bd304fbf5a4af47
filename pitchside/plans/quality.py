"""Data quality checks on the raw tables: column and key constraints, orphans, missing values and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import read_current_players, read_current_teams
from pitchside.entities.leagues import (
    REFERENCE_SEASON,
    deduplicate_leagues,
    league_entries,
    parse_league_entries,
)
from pitchside.entities.records import parse_metric_columns, strip_names
from pitchside.entities.relations import LEAGUES, PLAYERS, TEAMS, stored_values
from pitchside.entities.squads import get_squad_members
from pitchside.entities.teams import (
    get_reported_totals,
    team_entries,
    parse_team_entries,
)
from pitchside.functions.arrays import array_size_or_zero
from pitchside.functions.columns import alias_columns
from pitchside.functions.numbers import parse_player_value, sum_or_zero
from pitchside.functions.text import (
    UNKNOWN_DATE,
    UNKNOWN_TEXT,
    normalize_name,
    strip_text,
)
from pitchside.operators.constraints import column_violations, key_violations
from pitchside.operators.joins import sort_merge_join, lookup, find_orphans
from pitchside.operators.nearest import find_nearest_texts
from pitchside.operators.profile import null_counts
from pitchside.operators.reshape import flatten, union_all
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    LEAGUE_METRICS,
    LEAGUE_KEY,
    LEAGUE_SEASON_KEY,
    PLAYER_FIELDS,
    PROFILE_TYPES,
    TEAM_KEY,
    STRING,
)
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize

# Sentinel strings that represent a missing value in a player profile.
PLACEHOLDERS = ("", "-", UNKNOWN_TEXT, UNKNOWN_DATE)


def _union_with_label(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's keyword name."""
    return union_all(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would violate a NOT NULL or length constraint in the warehouse."""
    null_player_pos = {"player_pos": F.lit(None).cast("int")}
    leagues = parse_league_entries(
        read_table(spark, data_dir, "league_docs"), ["league_name", "league_url"]
    )
    teams = parse_team_entries(
        read_table(spark, data_dir, "team_docs"), ["team_name", "team_url"]
    )
    required_cols = [
        column
        for column in PLAYERS.payload
        if column.required and column.name in PROFILE_TYPES
    ]
    players = read_current_players(
        spark, data_dir, *[column.name for column in required_cols]
    )
    id_cols = [*FILE_ORDER_COLUMNS, "player_pos"]
    return _union_with_label(
        "table_name",
        leagues=column_violations(
            leagues.withColumns(
                {"league_url": strip_text("league_url"), **null_player_pos}
            ),
            LEAGUES.payload,
            id_cols,
        ),
        teams=column_violations(
            teams.withColumns({"team_url": strip_text("team_url"), **null_player_pos}),
            TEAMS.payload,
            id_cols,
        ),
        players=column_violations(
            players.withColumns(stored_values(players, required_cols)),
            required_cols,
            id_cols,
        ),
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in countries, leagues, teams and squad rows."""

    def select_key(df: DataFrame, key: Column) -> DataFrame:
        return df.select(key.cast("string").alias("key_text"))

    all_keys = _union_with_label(
        "source",
        countries=select_key(
            read_table(spark, data_dir, "country_list"), F.col("country_id")
        ),
        leagues=select_key(
            league_entries(read_table(spark, data_dir, "league_docs"), ["league_url"]),
            F.col("league_url"),
        ),
        teams=select_key(
            team_entries(read_table(spark, data_dir, "team_docs"), ["team_url"]),
            F.col("team_url"),
        ),
        squad_rows=select_key(
            read_table(spark, data_dir, "squad_rows"),
            F.concat_ws(":", "visit_id", "row_pos"),
        ),
    )
    return key_violations(all_keys, "key_text", by=["source"])


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan records: leagues without a country, teams without a league, and team details without a team."""
    countries = strip_names(read_table(spark, data_dir, "country_list"))
    leagues = strip_names(
        league_entries(read_table(spark, data_dir, "league_docs"), ["league_name"])
    )
    teams = strip_names(
        team_entries(read_table(spark, data_dir, "team_docs"), ["team_name"])
    )
    details = strip_names(
        flatten(read_table(spark, data_dir, "detail_docs"), "teams", ["team_name"])
    )

    def select_orphans(
        child_df: DataFrame, parent_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        orphans = find_orphans(
            child_df.select(*FILE_ORDER_COLUMNS, *join_keys), parent_df, join_keys
        )
        return orphans.select(
            *FILE_ORDER_COLUMNS, F.col(join_keys[-1]).alias("parent_name")
        )

    return _union_with_label(
        "source",
        leagues=select_orphans(leagues, countries, "country_name"),
        teams=select_orphans(teams, leagues, *LEAGUE_KEY),
        details=select_orphans(details, teams, *TEAM_KEY),
    )


def match_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a listed team for each squad that the load drops because its team page spells the name differently.

    Picks the name in the same league and season with the smallest edit distance after normalizing accents, case and
    whitespace, with no distance threshold. ``nearest_count`` is the number of tied names; the lexicographically
    smallest is suggested.
    """
    listed_teams = strip_names(
        team_entries(read_table(spark, data_dir, "team_docs"), ["team_name"])
    )
    squads = read_current_teams(spark, data_dir, "age").select(
        *TEAM_KEY, array_size_or_zero("players").alias("players")
    )
    unmatched = materialize(
        find_orphans(squads, listed_teams, TEAM_KEY).withColumn(
            "text", normalize_name("team_name")
        )
    )
    candidates = listed_teams.filter(
        ~F.col("team_name").isin("", UNKNOWN_TEXT)
    ).withColumnRenamed("team_name", "label")
    nearest = find_nearest_texts(
        unmatched,
        candidates.withColumn("text", normalize_name("label")),
        LEAGUE_SEASON_KEY,
    )
    return sort_merge_join(
        unmatched, nearest, [*LEAGUE_SEASON_KEY, "text"], "left"
    ).select(
        *squads.columns,
        F.col("label").alias("suggested_name"),
        "distance",
        F.coalesce("ties", F.lit(0)).cast("int").alias("nearest_count"),
    )


def name_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts from joining players to teams on team name alone and on the full team key.

    Counts are computed by multiplying group sizes, without running either join. A count that overflows 64 bits is null.
    """
    entries = strip_names(
        team_entries(read_table(spark, data_dir, "team_docs"), ["team_name"])
    )
    squads = read_current_teams(spark, data_dir, "age").select(
        *TEAM_KEY, array_size_or_zero("players").alias("players")
    )
    combined = entries.select(*TEAM_KEY, F.lit(1).alias("entries")).unionByName(
        squads, allowMissingColumns=True
    )
    counts_by_key = combined.groupBy(*TEAM_KEY).agg(
        F.sum("entries").alias("entries"), F.sum("players").alias("players")
    )
    counts_by_name = counts_by_key.groupBy("team_name").agg(
        F.sum("entries").alias("team_entries"),
        F.sum("players").alias("players"),
        F.try_multiply(F.sum("entries"), F.sum("players")).alias("rows_by_name"),
        F.coalesce(F.sum(F.col("entries") * F.col("players")), F.lit(0)).alias(
            "rows_by_identity"
        ),
    )
    return counts_by_name.dropna(subset=["team_entries", "players"])


def player_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per player field, including both nulls and placeholder values."""
    placeholder_conditions = {
        name: (
            strip_text(name).isin(*PLACEHOLDERS)
            if data_type == STRING
            else F.col(name) == 0
        )
        for name, data_type in PROFILE_TYPES.items()
    }
    counts = null_counts(
        read_current_players(spark, data_dir, *PLAYER_FIELDS),
        PLAYER_FIELDS,
        placeholder_conditions,
    )
    missing_share = F.try_divide(
        F.col("null_count") + F.col("placeholder_count"), "rows"
    )
    return counts.withColumn("missing_share", missing_share).withColumnRenamed(
        "rows", "players"
    )


def reconcile_league_totals(
    spark: SparkSession, data_dir: str, *, season: int = REFERENCE_SEASON
) -> DataFrame:
    """Compare each league's reported club count, player count and value with the totals of its teams in ``season``."""
    leagues = strip_names(
        parse_metric_columns(
            deduplicate_leagues(
                league_entries(read_table(spark, data_dir, "league_docs"))
            )
        )
    )
    teams = get_reported_totals(read_table(spark, data_dir, "team_docs")).filter(
        F.col("season") == season
    )
    agg_exprs = {
        "teams_found": F.count("*"),
        "players_found": F.sum("squad_size"),
        "value_found": F.sum("total_market"),
    }
    computed_totals = teams.groupBy(*LEAGUE_KEY).agg(*alias_columns(agg_exprs))
    joined = lookup(leagues, computed_totals, LEAGUE_KEY).fillna(0, list(agg_exprs))
    return joined.select(
        "league_url",
        *LEAGUE_METRICS,
        *agg_exprs,
        (F.col("value_found") - F.col("total_value")).alias("value_gap"),
    )


def reconcile_squad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawled squad's player count and value with the totals reported on the league page."""
    members = get_squad_members(read_table(spark, data_dir, "squad_rows"), "value_text")
    computed_totals = members.groupBy("team_url").agg(
        F.count("*").alias("players_found"),
        sum_or_zero(parse_player_value("value_text")).alias("value_found"),
    )
    reported_totals = get_reported_totals(read_table(spark, data_dir, "team_docs"))
    return sort_merge_join(computed_totals, reported_totals, "team_url", "left").select(
        "team_url",
        F.col("doc_id").isNotNull().alias("listed"),
        "squad_size",
        "total_market",
        "players_found",
        "value_found",
        (F.col("players_found") - F.col("squad_size")).alias("size_gap"),
        (F.col("value_found") - F.col("total_market")).alias("value_gap"),
    )
