"""End-to-end pipeline over stored pages: three crawl stages, the warehouse load and both reports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities import relations
from pitchside.entities.page_store import get_page_source
from pitchside.entities.relations import LEAGUES, PLAYERS, TEAMS
from pitchside.functions.columns import alias_columns
from pitchside.functions.urls import SITE_ROOT
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.reshape import flatten
from pitchside.plans import crawl
from pitchside.plans.reports import write_league_report, write_team_report
from pitchside.plans.warehouse import store_loads
from pitchside.sources.catalog import Warehouse
from pitchside.sources.documents import DETAIL_FEED, LEAGUE_FEED, TEAM_FEED
from pitchside.sources.exports import read_json_export
from pitchside.sources.storage import exists, touch
from pitchside.sources.tables import read_countries_to_crawl, read_table
from pitchside.workspace import resolve_output_dir, run_concurrently

log = logging.getLogger(__name__)


def league_totals(warehouse: Warehouse) -> DataFrame:
    """Return the count and total market value of teams and players for each league in the warehouse."""
    squad_totals = (
        warehouse.read(PLAYERS)
        .groupBy("team_id")
        .agg(F.count("*").alias("players"), F.sum("market_value").alias("value"))
    )
    agg_exprs = {
        "teams": F.count("*"),
        "players": F.sum("players"),
        "team_value": F.sum("total_market"),
        "player_value": F.sum("value"),
    }
    teams = sort_merge_join(warehouse.read(TEAMS), squad_totals, "team_id", "left")
    totals = teams.groupBy("league_id").agg(*alias_columns(agg_exprs))
    leagues = warehouse.read(LEAGUES).select(
        "league_id", "league_url", "league_name", "country_id"
    )
    return sort_merge_join(leagues, totals, "league_id", "left").fillna(
        0, list(agg_exprs)
    )


def refresh_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_countries: bool = False,
    page_store: str | None = None,
    seasons: Sequence[int] = crawl.CRAWL_SEASONS,
    root: str = SITE_ROOT,
) -> DataFrame:
    """Build the warehouse tables and reports from stored pages, and return the totals for each loaded league.

    Each stage writes a success marker to ``out_dir/finished`` once its output is complete. Rerunning with the same
    ``out_dir`` skips completed stages, so new pages require a new ``out_dir``. Runs that share a ``page_store``
    directory reuse parsed results, so each fetch is parsed only once.
    """
    out_dir = resolve_output_dir(spark, out_dir, "refresh_from_pages")
    country_list = read_countries_to_crawl(spark, data_dir, default_countries)
    pages = get_page_source(read_table(spark, data_dir, "site_pages"), page_store)

    def run_stage(name: str, task: Callable[[], object]) -> None:
        marker_path = f"{out_dir}/finished/{name}"
        if exists(spark, marker_path):
            log.info("%s: already finished", name)
        else:
            task()
            touch(spark, marker_path)

    run_stage(
        "leagues", lambda: crawl.export_leagues(country_list, pages, out_dir, root)
    )
    league_docs = read_json_export(spark, f"{out_dir}/league_docs.jsonl", LEAGUE_FEED)
    run_stage(
        "teams", lambda: crawl.export_teams(league_docs, pages, out_dir, seasons, root)
    )
    team_docs = read_json_export(spark, f"{out_dir}/team_docs.jsonl", TEAM_FEED)

    def load_tables() -> None:
        countries = relations.prepare_countries(country_list)
        leagues = relations.prepare_leagues(league_docs, countries)
        teams = relations.prepare_teams(team_docs, leagues)
        squads = flatten(
            read_json_export(spark, f"{out_dir}/detail_docs.jsonl", DETAIL_FEED),
            "teams",
        )
        players = relations.prepare_players(squads, teams, on=["team_url"])
        store_loads(spark, out_dir, [countries, leagues, teams, players])

    def export_details_and_load() -> None:
        run_stage(
            "details", lambda: crawl.export_details(team_docs, pages, out_dir, root)
        )
        run_stage("load", load_tables)

    run_concurrently(
        spark,
        export_details_and_load,
        lambda: run_stage(
            "league_report", lambda: write_league_report(league_docs, out_dir)
        ),
        lambda: run_stage("team_report", lambda: write_team_report(team_docs, out_dir)),
    )
    return league_totals(Warehouse(spark, f"{out_dir}/warehouse"))
