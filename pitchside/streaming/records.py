"""Streaming jobs over league and team records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.leagues import league_entries, validate_league_fields
from pitchside.entities.records import parse_metric_columns
from pitchside.entities.teams import parse_team_entries
from pitchside.operators.profile import sample_std
from pitchside.operators.reshape import melt
from pitchside.operators.screening import filter_accepted, filter_rejected
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    LEAGUE_METRICS,
    LEAGUE_KEY,
    TEAM_METRICS,
)
from pitchside.sources.tables import stream_table
from pitchside.streaming.sinks import AppendSink, MergedTable, run_available_now
from pitchside.workspace import resolve_output_dir


def stream_league_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the first valid entry per league URL in file order, and quarantine invalid entries."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_league_intake")
    validated_df = validate_league_fields(
        league_entries(stream_table(spark, data_dir, "league_docs", files_per_batch))
    )
    first_entry = F.min(
        F.struct(*FILE_ORDER_COLUMNS, *LEAGUE_KEY, *LEAGUE_METRICS)
    ).alias("first")
    deduped_df = (
        parse_metric_columns(filter_accepted(validated_df))
        .groupBy("league_url")
        .agg(first_entry, F.count("*").alias("times_seen"))
    )
    updates_df = deduped_df.select("league_url", "first.*", "times_seen")
    leagues_sink = MergedTable.keyed(updates_df, f"{out_dir}/leagues", ["league_url"])
    run_available_now(
        spark,
        leagues_sink,
        AppendSink(filter_rejected(validated_df), f"{out_dir}/invalid_leagues"),
    )
    return leagues_sink.read()


def stream_league_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the count, mean, sample standard deviation, minimum and maximum of each team metric per league."""
    teams_df = parse_team_entries(
        stream_table(spark, data_dir, "team_docs", files_per_batch).dropna(
            subset=["league_name"]
        )
    )
    key_cols = ["league_name", "metric"]
    stats_df = (
        melt(teams_df, TEAM_METRICS, ["league_name"])
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            sample_std("value").alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    sink = MergedTable.keyed(
        stats_df,
        f"{resolve_output_dir(spark, out_dir, 'stream_league_stats')}/league_stats",
        key_cols,
    )
    run_available_now(spark, sink)
    return sink.read()
