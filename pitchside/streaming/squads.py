"""Streaming jobs over squad rows and stats pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.records import strip_names
from pitchside.entities.squads import get_squad_members, explode_stats_arrays
from pitchside.functions.numbers import parse_player_value
from pitchside.functions.urls import last_url_segment
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.sources.tables import stream_table
from pitchside.streaming.sinks import AppendSink, MergedTable, run_available_now
from pitchside.workspace import resolve_output_dir

# A stats page joins to a squad row only if it was fetched at most this many minutes later.
JOIN_WINDOW_MINUTES = 60
JOINED_STAT_FIELDS = ("appearance", "goals", "assists", "minutes_played")

_PLAYER_FIELDS = ("player_name", "player_position", "market_value")
_NUM_SHARDS = 100


def _read_player_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    squad_rows_df = strip_names(
        stream_table(spark, data_dir, "squad_rows", files_per_batch)
    )
    parsed_df = squad_rows_df.withColumn(
        "market_value", parse_player_value("value_text")
    )
    return parsed_df.select(
        "team_url", "row_pos", "visit_id", "fetched_at", *_PLAYER_FIELDS
    )


def _get_current_squads(rows: DataFrame) -> DataFrame:
    return get_squad_members(rows, *_PLAYER_FIELDS)


def _season_shard() -> Column:
    """Return the shard ID: the last two digits of the season in the team URL. Other URLs are hash-partitioned."""
    return F.pmod(
        F.coalesce(last_url_segment("team_url").try_cast("int"), F.hash("team_url")),
        F.lit(_NUM_SHARDS),
    )


def _filter_new_members(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Return the deduplicated ``arriving`` rows that belong to their team's latest visit and are not yet stored."""
    affected_df = lookup(
        stored, arriving.select("team_url").distinct(), ["team_url"], "left_semi"
    )
    return sort_merge_join(
        _get_current_squads(affected_df.unionByName(arriving)),
        affected_df,
        ["visit_id", "row_pos"],
        "left_anti",
    )


def stream_squad_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert into a table of current squads, where a newer visit replaces a team's entire squad.

    Each micro-batch is compared with the stored squads of the affected teams, so late-arriving older visits and
    duplicate rows are never written. Shards for other seasons are not read. The table itself is the only state: the
    streaming query is stateless.
    """
    table_dir = f"{resolve_output_dir(spark, out_dir, 'stream_squad_upsert')}/squads"
    players_df = _read_player_stream(spark, data_dir, files_per_batch)
    sink = MergedTable(
        players_df,
        table_dir,
        _get_current_squads,
        winners=_filter_new_members,
        shard=_season_shard(),
    )
    run_available_now(spark, sink)
    return sink.read()


def stream_squad_stats_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join squad rows to player stats on visit and player name, and append the matches to a table."""
    join_keys = ["visit_id", "player_name"]
    squad_rows_df = _read_player_stream(spark, data_dir, files_per_batch)
    named_players_df = squad_rows_df.drop("player_position").filter(
        F.col("player_name") != ""
    )
    players_df = named_players_df.dropDuplicates(["visit_id", "row_pos", "fetched_at"])
    stats_lists_df = stream_table(spark, data_dir, "stats_lists", files_per_batch).drop(
        "team_url"
    )
    pages_df = stats_lists_df.dropDuplicates(["visit_id", "fetched_at"])
    last_per_name_df = explode_stats_arrays(pages_df, last_only=True)
    stats_df = last_per_name_df.select(
        *join_keys, F.col("fetched_at").alias("stats_at"), *JOINED_STAT_FIELDS
    )

    within_join_window = f"stats_at >= fetched_at AND stats_at <= fetched_at + INTERVAL {JOIN_WINDOW_MINUTES} MINUTES"
    joined_df = players_df.join(stats_df, join_keys).filter(within_join_window)
    output_df = joined_df.select(
        "visit_id",
        "row_pos",
        "team_url",
        "player_name",
        "market_value",
        *JOINED_STAT_FIELDS,
    )
    sink = AppendSink(
        output_df,
        f"{resolve_output_dir(spark, out_dir, 'stream_squad_stats_join')}/matches",
    )
    run_available_now(spark, sink)
    return sink.read()
