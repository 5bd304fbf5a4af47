"""Crawl frontier jobs: validate fetches, resolve redirects and list the URLs still to be fetched."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.fetches import (
    FETCH_ORDER_COLUMNS,
    REDIRECTS,
    parse_latest_pages,
    is_successful_fetch,
    with_fetch_history,
)
from pitchside.entities.leagues import REFERENCE_SEASON, league_entries
from pitchside.entities.teams import team_entries
from pitchside.functions import urls
from pitchside.functions.columns import alias_columns
from pitchside.functions.text import has_text
from pitchside.operators.dedup import dedup_latest
from pitchside.operators.joins import expand_seasons, sort_merge_join, skew_join
from pitchside.operators.links import resolve_link_chains
from pitchside.operators.reshape import union_all
from pitchside.sources import layouts
from pitchside.sources.exports import write_table
from pitchside.sources.tables import read_countries_to_crawl, read_table
from pitchside.workspace import materialize, resolve_output_dir

BACKFILL_SEASONS = range(2018, 2024)
MAX_REDIRECTS = 20


def validate_fetches(
    spark: SparkSession, data_dir: str, *, host: str = urls.SITE_HOST
) -> DataFrame:
    """Classify each fetch as ``ok``, ``failed``, or ``off_site`` if its URL is outside the allowed host."""
    fetches = (
        read_table(spark, data_dir, "site_pages")
        .select("fetch_id", "url", "status")
        .distinct()
    )
    validation_result = (
        F.when(~urls.is_allowed_host("host", host), "off_site")
        .when(is_successful_fetch(), "ok")
        .otherwise("failed")
    )
    with_host = fetches.withColumn("host", urls.url_host("url"))
    return with_host.select(
        "fetch_id", "url", "host", "status", validation_result.alias("verdict")
    )


def season_backfill_requests(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = BACKFILL_SEASONS
) -> DataFrame:
    """Build a request for each known league in each of ``seasons``, with its attempt count and fetched flag."""
    entries = league_entries(read_table(spark, data_dir, "league_docs"), ["league_url"])
    leagues = entries.filter(has_text("league_url")).select("league_url").distinct()
    requests = expand_seasons(leagues, seasons).withColumn(
        "url", urls.season_url("league_url", "season")
    )
    pages = read_table(spark, data_dir, "site_pages").filter(
        F.col("url").contains(urls.SEASON_QUERY)
    )
    return with_fetch_history(requests, pages).select(
        "league_url", "season", "url", "attempts", "fetched"
    )


def _build_requests(df: DataFrame, **url_by_kind: Column) -> DataFrame:
    return df.unpivot([], alias_columns(url_by_kind), "kind", "url").dropna()


def _distinct_site_urls(entries: DataFrame, url_column: str, root: str) -> DataFrame:
    return (
        entries.filter(F.col(url_column).startswith(f"{root}/"))
        .select(url_column)
        .distinct()
    )


def _build_team_requests(teams: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Build requests for each team page and, once it has been fetched, for the team's squad and stats pages."""
    has_tabs = F.col("html").contains(layouts.TAB_BAR_CLASS)
    headers = parse_latest_pages(
        pages, {"header": has_tabs}, header=layouts.TEAM_HEADER_LAYOUT
    )
    links = headers.select(
        F.col("url").alias("team_url"), "fetched_at", "header.squad_link"
    )
    return _build_requests(
        sort_merge_join(teams, links, "team_url", "left"),
        team=F.col("team_url"),
        squad=urls.absolute_url("squad_link", root),
        stats=F.when(F.col("fetched_at").isNotNull(), urls.stats_url("team_url")),
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_countries: bool = False,
    season: int = REFERENCE_SEASON,
    root: str = urls.SITE_ROOT,
) -> DataFrame:
    """Write the target URLs with no successful fetch yet, partitioned by kind, so an interrupted crawl can resume."""
    pages = read_table(spark, data_dir, "site_pages")
    leagues = league_entries(read_table(spark, data_dir, "league_docs"), ["league_url"])
    teams = team_entries(read_table(spark, data_dir, "team_docs"), ["team_url"])
    countries = read_countries_to_crawl(spark, data_dir, default_countries)
    request_dfs = [
        _build_requests(countries, country=urls.country_url("country_id", root)),
        _build_requests(
            _distinct_site_urls(leagues, "league_url", root),
            league=urls.season_url("league_url", F.lit(season)),
        ),
        _build_team_requests(_distinct_site_urls(teams, "team_url", root), pages, root),
    ]
    request_history = with_fetch_history(union_all(request_dfs).distinct(), pages)
    pending = request_history.filter(~F.col("fetched")).select(
        "kind", "url", "attempts", "last_status", "last_fetched_at"
    )
    return write_table(
        pending,
        f"{resolve_output_dir(spark, out_dir, 'crawl_frontier')}/open_requests",
        ["kind"],
    )


def resolve_redirects(
    spark: SparkSession, data_dir: str, *, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Resolve each redirect to its final URL using the latest fetch per URL. Loops are reported as ``too_many``."""
    fetches = read_table(spark, data_dir, "site_pages").select(
        "url", *FETCH_ORDER_COLUMNS, "status", "redirect_to"
    )
    latest = materialize(
        dedup_latest(fetches, ["url"], FETCH_ORDER_COLUMNS).drop(*FETCH_ORDER_COLUMNS)
    )
    redirects = latest.filter(
        F.col("status").isin(*REDIRECTS) & F.col("redirect_to").isNotNull()
    )
    links = redirects.select("url", F.col("redirect_to").alias("final_url"))
    chains = resolve_link_chains(links, "url", "final_url", max_hops)
    fetch_outcomes = latest.select(
        F.col("url").alias("final_url"),
        F.when(is_successful_fetch(), "ok").otherwise("failed").alias("outcome"),
    )
    outcome = F.when(F.col("final_url").isNull(), "too_many").otherwise(
        F.coalesce("outcome", F.lit("unfetched"))
    )
    return skew_join(chains, fetch_outcomes, ["final_url"]).withColumn(
        "outcome", outcome
    )
