"""The three crawl stages, which parse stored pages into league, team and detail records.

Each stage exports its records as JSON Lines, named after the table that the next stage reads. Given a ``page_store``
directory, parsing is incremental: a stage parses only new fetches, then processes everything in the store.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.details import TEAMS_PER_RECORD
from pitchside.entities.fetches import FETCH_ORDER_COLUMNS, join_requests_to_pages
from pitchside.entities.leagues import (
    REFERENCE_SEASON,
    deduplicate_leagues,
    league_entries,
    validate_leagues,
)
from pitchside.entities.page_store import PageSource, get_page_source
from pitchside.entities.records import strip_names, with_valid_entries
from pitchside.entities.squads import merge_page_players
from pitchside.entities.teams import clean_teams, deduplicate_teams, team_entries
from pitchside.functions import urls
from pitchside.functions.text import has_text
from pitchside.operators.joins import expand_seasons, sort_merge_join
from pitchside.operators.ordering import assign_ids
from pitchside.operators.reshape import flatten, collect_nested
from pitchside.operators.screening import filter_accepted, is_accepted, apply_rules
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    HEADER_FIELDS,
    LEAGUE_FIELDS,
    LEAGUE_SEASON_KEY,
    TEAM_FIELDS,
)
from pitchside.sources.exports import (
    write_json_records,
    write_keyed_details,
    write_rejected,
)
from pitchside.sources.tables import read_countries_to_crawl, read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently

CRAWL_SEASONS = range(REFERENCE_SEASON, REFERENCE_SEASON + 1)


def export_leagues(
    countries_df: DataFrame, pages: PageSource, out_dir: str, root: str = urls.SITE_ROOT
) -> DataFrame:
    """Write one record per fetch of a listed country's page, containing its new leagues. Return those leagues."""
    valid_countries_df = strip_names(countries_df).filter(
        F.col("country_id").isNotNull() & (F.col("country_name") != "")
    )
    country_urls_df = valid_countries_df.withColumn(
        "url", urls.country_url("country_id", root)
    )
    requests_df = country_urls_df.groupBy("url").agg(
        F.min("country_name").alias("country_name")
    )
    docs_df = join_requests_to_pages(requests_df, pages.in_role("leagues"))
    entries_df = league_entries(docs_df).withColumn(
        "league_url", urls.absolute_url("league_url", root)
    )
    validated_df = materialize(validate_leagues(entries_df))
    records_df = with_valid_entries(docs_df, validated_df, "leagues", LEAGUE_FIELDS)
    run_concurrently(
        countries_df.sparkSession,
        lambda: write_json_records(
            records_df.orderBy("doc_id"), f"{out_dir}/league_docs.jsonl"
        ),
        lambda: write_rejected(validated_df, out_dir, "crawled_leagues"),
    )
    return filter_accepted(validated_df).select("country_name", *LEAGUE_FIELDS)


def export_teams(
    league_docs_df: DataFrame,
    pages: PageSource,
    out_dir: str,
    seasons: Sequence[int] = CRAWL_SEASONS,
    root: str = urls.SITE_ROOT,
) -> DataFrame:
    """Write one record per fetch of a known league's page that contains new teams. Return those teams."""
    league_entries_df = league_entries(league_docs_df, ["league_name", "league_url"])
    leagues_df = strip_names(
        deduplicate_leagues(
            league_entries_df.filter(has_text("country_name") & has_text("league_name"))
        )
    )
    url = urls.season_url("league_url", "season")
    requests_df = expand_seasons(leagues_df, seasons).select(
        url.alias("url"), *LEAGUE_SEASON_KEY
    )
    docs_df = join_requests_to_pages(requests_df, pages.in_role("teams"))
    entries_df = team_entries(docs_df).withColumn(
        "team_url", urls.absolute_url("team_url", root)
    )
    validated_df = materialize(clean_teams(entries_df, require_url=True))
    records_df = collect_nested(
        filter_accepted(validated_df),
        ["doc_id", "saved_at", *LEAGUE_SEASON_KEY],
        "pos",
        "teams",
        TEAM_FIELDS,
    )
    run_concurrently(
        league_docs_df.sparkSession,
        lambda: write_json_records(
            records_df.orderBy("doc_id"), f"{out_dir}/team_docs.jsonl"
        ),
        lambda: write_rejected(validated_df, out_dir, "crawled_teams"),
    )
    return filter_accepted(validated_df).select(*LEAGUE_SEASON_KEY, *TEAM_FIELDS)


def _with_players(
    teams: DataFrame, pages: PageSource, current_pages_df: DataFrame, root: str
) -> DataFrame:
    """Add a ``players`` array to ``teams`` by merging each team's linked squad page with its stats page."""

    def join_page(df: DataFrame, role: str, url: Column) -> DataFrame:
        role_pages_df = current_pages_df.filter(F.col(role).isNotNull()).select(
            "url", role
        )
        return pages.join(df.withColumn("url", url), role_pages_df, ["url"]).drop("url")

    with_squads_df = join_page(teams, "squad", urls.absolute_url("squad_link", root))
    with_stats_df = join_page(with_squads_df, "stats", urls.stats_url("team_url"))
    return with_stats_df.withColumn(
        "players", merge_page_players(F.col("squad"), F.col("stats"))
    ).drop("squad", "stats")


def _with_headers(team_docs_df: DataFrame, parsed_pages_df: DataFrame) -> DataFrame:
    """Join deduplicated teams to their page header and fetch metadata. Teams without a page get a ``reason``."""
    headers_df = strip_names(
        parsed_pages_df.select(
            F.col("url").alias("team_url"), *FETCH_ORDER_COLUMNS, "header.*"
        )
    )
    joined_df = sort_merge_join(
        deduplicate_teams(team_docs_df).drop("saved_at"), headers_df, "team_url", "left"
    )
    return apply_rules(joined_df, {"no_page": F.col("fetched_at").isNull()})


def crawled_teams(
    team_docs_df: DataFrame, pages: PageSource, root: str = urls.SITE_ROOT
) -> DataFrame:
    """Return one row per listed team that has a page, with its listing, fetch metadata, page header and players."""
    current_pages_df = pages.current()
    return _with_players(
        filter_accepted(_with_headers(team_docs_df, current_pages_df)),
        pages,
        current_pages_df,
        root,
    )


def _chunk_into_records(teams: DataFrame) -> DataFrame:
    """Group each listing's teams into records of bounded size, using the first team's ``place`` as ``doc_id``."""
    chunked_df = teams.withColumns(
        {"listing": F.col("doc_id"), "part": F.floor(F.col("place") / TEAMS_PER_RECORD)}
    )
    metadata_aggs = [
        F.min("place").alias("doc_id"),
        F.max("fetched_at").alias("saved_at"),
    ]
    fields = [*HEADER_FIELDS, "team_url", "players"]
    nested_df = collect_nested(
        chunked_df,
        ["listing", "part", *LEAGUE_SEASON_KEY],
        "place",
        "teams",
        fields,
        *metadata_aggs,
    )
    return nested_df.select("doc_id", "saved_at", *LEAGUE_SEASON_KEY, "teams")


def export_details(
    team_docs_df: DataFrame, pages: PageSource, out_dir: str, root: str = urls.SITE_ROOT
) -> DataFrame:
    """Write all teams that have a page to the keyed JSON document, and return its records."""
    current_pages_df = pages.current()
    validated_df = assign_ids(
        _with_headers(team_docs_df, current_pages_df),
        FILE_ORDER_COLUMNS,
        "place",
        is_accepted(),
    )

    def export() -> DataFrame:
        records_df = materialize(
            _chunk_into_records(
                _with_players(
                    filter_accepted(validated_df), pages, current_pages_df, root
                )
            )
        )
        write_keyed_details(records_df, f"{out_dir}/detail_docs.jsonl")
        return records_df

    status_df = validated_df.select("team_url", *LEAGUE_SEASON_KEY, "reason")
    return run_concurrently(
        team_docs_df.sparkSession,
        export,
        lambda: write_rejected(status_df, out_dir, "crawled_details"),
    )[0]


def crawl_leagues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_countries: bool = False,
    page_store: str | None = None,
    root: str = urls.SITE_ROOT,
) -> DataFrame:
    """Parse the stored pages of the listed countries into valid leagues, deduplicated by URL.

    With ``default_countries``, England, France, Germany, Italy and Spain are used instead of the country list.
    """
    countries_df = read_countries_to_crawl(spark, data_dir, default_countries)
    pages = get_page_source(read_table(spark, data_dir, "site_pages"), page_store)
    return export_leagues(
        countries_df, pages, resolve_output_dir(spark, out_dir, "crawl_leagues"), root
    )


def crawl_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    leagues: str | None = None,
    page_store: str | None = None,
    seasons: Sequence[int] = CRAWL_SEASONS,
    root: str = urls.SITE_ROOT,
) -> DataFrame:
    """Parse the stored pages of every known league and season into cleaned teams, deduplicated by URL."""
    league_docs_df = read_table(
        spark, data_dir, "league_docs", leagues, missing_ok=True
    )
    pages = get_page_source(read_table(spark, data_dir, "site_pages"), page_store)
    return export_teams(
        league_docs_df,
        pages,
        resolve_output_dir(spark, out_dir, "crawl_teams"),
        seasons,
        root,
    )


def crawl_team_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    teams: str | None = None,
    page_store: str | None = None,
    root: str = urls.SITE_ROOT,
) -> DataFrame:
    """Join each team's header, squad and stats pages. Return one row per player, or one per team with no players."""
    team_docs_df = read_table(spark, data_dir, "team_docs", teams, missing_ok=True)
    pages = get_page_source(read_table(spark, data_dir, "site_pages"), page_store)
    records_df = export_details(
        team_docs_df,
        pages,
        resolve_output_dir(spark, out_dir, "crawl_team_details"),
        root,
    )
    return flatten(records_df, "teams").select(
        "team_url", *LEAGUE_SEASON_KEY, *HEADER_FIELDS, F.inline_outer("players")
    )
