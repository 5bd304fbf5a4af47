"""Jobs that extract typed rows from each page kind and maintain the parsed page store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import parse_header_metrics
from pitchside.entities.fetches import (
    FETCH_ORDER_COLUMNS,
    parse_latest_pages_of_kind,
    is_successful_fetch,
)
from pitchside.entities.page_store import ROLE_BY_KIND, PageStore
from pitchside.entities.squads import explode_player_stats, explode_player_profiles
from pitchside.functions.arrays import compact_strings
from pitchside.functions.text import strip_to_null
from pitchside.functions.urls import SITE_ROOT, absolute_url
from pitchside.operators.dedup import dedup_latest
from pitchside.operators.joins import lookup
from pitchside.sources import layouts
from pitchside.sources.pages import parse_pages
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir

NEW_FETCHES_SINCE = datetime(2024, 3, 15, tzinfo=UTC)


def _read_current_pages(
    spark: SparkSession, data_dir: str, kind: str, layout: layouts.Layout
) -> DataFrame:
    return parse_latest_pages_of_kind(
        read_table(spark, data_dir, "site_pages"), kind, layout
    )


def extract_team_headers(
    spark: SparkSession, data_dir: str, *, root: str = SITE_ROOT
) -> DataFrame:
    """Extract the header fields and squad URL from the latest version of each team page."""
    headers = _read_current_pages(
        spark, data_dir, "team", layouts.TEAM_HEADER_LAYOUT
    ).select("url", "team.*")
    name = strip_to_null("team_name")
    squad_url = absolute_url("squad_link", root)
    return headers.select(
        "url",
        name.alias("team_name"),
        *parse_header_metrics(),
        squad_url.alias("squad_url"),
    )


def extract_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract player profiles from the latest version of each squad page."""
    return explode_player_profiles(
        _read_current_pages(spark, data_dir, "squad", layouts.SQUAD_LIST_LAYOUT), "url"
    )


def extract_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract player season statistics from the latest version of each stats page."""
    return explode_player_stats(
        _read_current_pages(spark, data_dir, "stats", layouts.STATS_LIST_LAYOUT), "url"
    )


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the list rows and links in each successful fetch. Zero counts suggest a blocked page or layout change."""
    kind = F.col("kind")
    pages = read_table(spark, data_dir, "site_pages").filter(
        is_successful_fetch() & kind.isin(*layouts.LINK_COUNT_LAYOUTS)
    )
    layout_conditions = {name: kind == name for name in layouts.LINK_COUNT_LAYOUTS}
    parsed = parse_pages(
        pages.select("fetch_id", "url", kind, "html"),
        layout_conditions,
        **layouts.LINK_COUNT_LAYOUTS,
    )
    links_per_row = F.coalesce(*layouts.LINK_COUNT_LAYOUTS)
    link_count = F.aggregate(links_per_row, F.lit(0), lambda acc, x: acc + x)
    fetch_counts = parsed.select(
        "fetch_id",
        "url",
        kind,
        F.size(links_per_row).alias("list_rows"),
        link_count.alias("links"),
    )
    counts = materialize(fetch_counts.distinct())
    totals_by_kind = counts.groupBy(kind).agg(F.sum("list_rows").alias("kind_rows"))
    return counts.join(F.broadcast(totals_by_kind), "kind").select(
        *counts.columns, "kind_rows"
    )


def describe_fetches(stored_fetches: DataFrame) -> DataFrame:
    """Summarize parsed fetches of the five page kinds with row counts, names and a latest-per-URL flag."""
    kind = F.col("kind")
    names_by_kind = {
        "country": F.col("leagues.league_name"),
        "league": F.col("teams.team_name"),
        "team": F.array("header.team_name"),
        "squad": F.col("squad.player_name"),
        "stats": F.col("stats.player_name"),
    }
    names = F.coalesce(
        *[
            F.when(kind == page_kind, names_col)
            for page_kind, names_col in names_by_kind.items()
        ]
    )
    fetches = stored_fetches.filter(kind.isin(*ROLE_BY_KIND))
    latest = dedup_latest(fetches, ["url"], FETCH_ORDER_COLUMNS).select(
        "fetch_id", F.lit(True).alias("is_latest")
    )
    summary = fetches.select(
        "fetch_id",
        "url",
        kind,
        "run",
        F.when(kind == "team", 0).otherwise(F.size(names)).alias("list_rows"),
        F.array_join(compact_strings(names), "|").alias("names"),
    )
    flagged = lookup(summary, latest, ["fetch_id"]).fillna({"is_latest": False})
    return flagged.select(
        "fetch_id", "url", kind, "run", "is_latest", "list_rows", "names"
    )


def parse_new_fetches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = NEW_FETCHES_SINCE,
) -> DataFrame:
    """Incrementally parse new fetches into the ``parsed_pages`` store in ``out_dir`` and summarize the whole store.

    An empty store is first backfilled, in a separate run, with the fetches made before ``since``. The store can be
    passed to the crawl stages as ``page_store``.
    """
    page_store = PageStore(
        spark, f"{resolve_output_dir(spark, out_dir, 'parse_new_fetches')}/parsed_pages"
    )
    pages = read_table(spark, data_dir, "site_pages")
    if not page_store.runs():
        page_store.add(pages.filter(F.col("fetched_at") < since))
    page_store.add(pages)
    return describe_fetches(page_store.fetches())
