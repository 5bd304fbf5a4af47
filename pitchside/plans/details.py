"""Jobs that maintain the saved team details: coverage reporting, export and upserts."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import (
    SAVE_ORDER,
    STORED_TEAM_SCHEMA,
    get_current_teams,
    explode_team_details,
    parse_header_metrics,
    validate_team_keys,
    read_current_teams,
)
from pitchside.entities.page_store import PageSource, get_page_source
from pitchside.functions.arrays import count_present, array_size_or_zero, sum_present
from pitchside.functions.urls import SITE_ROOT
from pitchside.operators.reshape import flatten, collect_nested
from pitchside.operators.screening import filter_accepted
from pitchside.plans.crawl import crawled_teams
from pitchside.schemas import HEADER_FIELDS, LEAGUE_SEASON_KEY, TEAM_KEY
from pitchside.sources.documents import DETAIL_FEED
from pitchside.sources.exports import (
    read_json_export,
    write_keyed_details,
    write_rejected,
)
from pitchside.sources.merge_store import MergeStore
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently, store

UPDATES_SINCE = datetime(2024, 3, 15, tzinfo=UTC)


def _squad_value() -> Column:
    return F.coalesce(sum_present("players.market_value"), F.lit(0.0))


def team_stats_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current teams have season stats and which are still missing their squad or stats page."""
    teams_df = read_current_teams(spark, data_dir, "age")
    counts_df = teams_df.select(
        *TEAM_KEY,
        array_size_or_zero("players").alias("players"),
        count_present("players.age").alias("players_with_age"),
    )
    return counts_df.withColumn("has_stats", F.col("players_with_age") > 0)


def type_team_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each current team's table position, national player count and transfer balance (not in the warehouse)."""
    return read_current_teams(spark, data_dir, *HEADER_FIELDS).select(
        *TEAM_KEY, *parse_header_metrics()
    )


def export_team_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current teams to the keyed JSON document, then read it back and summarize each league-season."""
    path = f"{resolve_output_dir(spark, out_dir, 'export_team_details')}/current/detail_docs.jsonl"
    teams_df = get_current_teams(read_table(spark, data_dir, "detail_docs"))
    export_df = teams_df.withColumns(
        {"team_name": F.col("saved_name"), "players": F.coalesce("players", F.array())}
    )
    records_df = collect_nested(
        export_df,
        ["doc_id", "saved_at", *LEAGUE_SEASON_KEY],
        "pos",
        "teams",
        [*HEADER_FIELDS, "players"],
    )
    write_keyed_details(materialize(records_df), path)

    reloaded_df = flatten(read_json_export(spark, path, DETAIL_FEED), "teams")
    return reloaded_df.groupBy(*LEAGUE_SEASON_KEY, "league_key").agg(
        F.count("*").alias("teams"),
        F.sum(F.size("players")).alias("players"),
        F.sum(count_present("players.age")).alias("players_with_age"),
        F.sum(_squad_value()).alias("market_value"),
    )


def team_store(spark: SparkSession, out_dir: str) -> MergeStore:
    """Return the store of teams and their players in ``out_dir``. A merge only rewrites the affected seasons."""
    return MergeStore(
        spark,
        f"{out_dir}/team_details",
        STORED_TEAM_SCHEMA,
        TEAM_KEY,
        SAVE_ORDER,
        "season",
    )


def upsert_team_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = UPDATES_SINCE,
) -> DataFrame:
    """Upsert the saved teams into the store in ``out_dir``, and return the merge action for each team.

    A new store is first initialized with the teams saved before ``since``. Stored teams are never deleted.
    """
    out_dir = resolve_output_dir(spark, out_dir, "upsert_team_details")
    target = team_store(spark, out_dir)
    entries_df = explode_team_details(read_table(spark, data_dir, "detail_docs"))

    def merge() -> None:
        updates_df = filter_accepted(entries_df)
        is_update = F.col("saved_at") >= since
        if not target.exists():
            target.merge(updates_df.filter(~is_update))
            updates_df = updates_df.filter(is_update)
        target.merge(updates_df)

    run_concurrently(
        spark, merge, lambda: write_rejected(entries_df, out_dir, "team_details")
    )
    return target.read().select(
        *TEAM_KEY,
        "action",
        "doc_id",
        "saved_at",
        "table_position",
        array_size_or_zero("players.market_value").alias("players"),
        _squad_value().alias("market_value"),
    )


def merge_crawl(
    team_docs_df: DataFrame, pages: PageSource, out_dir: str, root: str = SITE_ROOT
) -> DataFrame:
    """Crawl the listed teams that have pages, upsert them into the store in ``out_dir``, and return all stored teams.

    A crawled team overwrites the whole stored row with the same key, even if older. ``saved_at`` is the fetch time.
    """
    version_cols = {
        "saved_at": F.col("fetched_at"),
        "doc_id": F.col("fetch_id"),
        "pos": F.lit(0),
    }
    crawled_df = store(
        validate_team_keys(
            crawled_teams(team_docs_df, pages, root).withColumns(version_cols)
        )
    )
    write_rejected(crawled_df, out_dir, "crawled_without_identity")
    target = team_store(team_docs_df.sparkSession, out_dir)
    target.merge(filter_accepted(crawled_df), even_if_older=True)
    return target.read()


def merge_new_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_store: str | None = None,
    root: str = SITE_ROOT,
) -> DataFrame:
    """Upsert the crawled teams into the store in ``out_dir``, retaining stored teams that were not crawled.

    A new store is first initialized with the current teams from ``detail_docs``, if that table exists in ``data_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "merge_new_crawl")
    if not (target := team_store(spark, out_dir)).exists():
        saved_df = explode_team_details(
            read_table(spark, data_dir, "detail_docs", missing_ok=True)
        )
        target.merge(filter_accepted(saved_df))
    team_docs_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("team_docs", "site_pages")
    )
    return merge_crawl(
        team_docs_df, get_page_source(pages_df, page_store), out_dir, root
    ).select(
        *TEAM_KEY,
        "action",
        F.when(F.col("action") != "kept", F.col("team_url")).alias("team_url"),
        "table_position",
        array_size_or_zero("players.age").alias("players"),
        count_present("players.age").alias("players_with_age"),
        _squad_value().alias("market_value"),
    )
