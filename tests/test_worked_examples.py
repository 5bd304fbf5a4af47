"""Edge-case tests for each job's business rules, with hand-calculated expected results."""

import math
from datetime import date

import pytest

from pitchside.plans import market, quality, team_statistics
from pitchside.schemas import LEAGUE_FIELDS
from tests import handmade
from tests.compare import assert_same_rows

DEFAULT_LEAGUE = {"country_name": "Aland", "league_name": "North", "season": 2022}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, handmade.write_tables(tmp_path, **tables))


def league_docs(*leagues):
    entries = [dict(zip(LEAGUE_FIELDS, league)) for league in leagues]
    return [
        {
            "doc_id": 0,
            "saved_at": handmade.at(0),
            "country_name": "Aland",
            "leagues": entries,
        }
    ]


def docs_of(*teams):
    """Build one document per team, using ``DEFAULT_LEAGUE`` for league fields the team does not set."""
    return [
        {
            "doc_id": doc_id,
            "saved_at": handmade.at(doc_id),
            **DEFAULT_LEAGUE,
            **team,
            "teams": [team],
        }
        for doc_id, team in enumerate(teams)
    ]


def squad_rows(*members):
    """Build one row per squad member, with one ``visit_id`` per ``team_url``."""
    rows = [
        {
            "row_pos": pos,
            "fetched_at": handmade.at(0),
            "team_url": "a",
            **DEFAULT_LEAGUE,
            **row,
        }
        for pos, row in enumerate(members)
    ]
    urls = [row["team_url"] for row in rows]
    return [{"visit_id": urls.index(row["team_url"]), **row} for row in rows]


def test_perfect_correlation_has_zero_p_value(run):
    teams = handmade.make_team_docs(
        [(20, age, 3, value, value) for age, value in ((24.1, 1), (24.2, 2), (24.4, 4))]
    )
    correlations_df = (
        run(team_statistics.pearson_tests, team_docs=teams)
        .dropna()
        .select("r", "p_value")
    )
    assert correlations_df.collect() == [(1.0, 0.0)] * 3


def test_rollup_distinguishes_null_season_from_league_subtotal(run):
    teams = docs_of(
        {"team_url": "a", "squad_size": "20", "total_market": "€1k"},
        {"team_url": "a", "squad_size": "99", "total_market": "€9k"},
        {"team_url": "b", "squad_size": "5", "total_market": "-", "season": None},
    )
    assert_same_rows(
        run(market.value_rollup, team_docs=teams),
        [
            ("season", "Aland", "North", 2022, 1, 20.0, 1000.0),
            ("season", "Aland", "North", None, 1, 5.0, 0.0),
            ("league", "Aland", "North", None, 2, 25.0, 1000.0),
            ("country", "Aland", None, None, 2, 25.0, 1000.0),
            ("all", None, None, None, 2, 25.0, 1000.0),
        ],
    )


def test_value_change_is_null_when_previous_season_is_missing(run):
    values_by_season = {2018: "0", 2019: "50", 2021: "80", 2022: "60"}
    teams = [
        {"team_url": f"c/{season}", "season": season, "total_market": value}
        for season, value in values_by_season.items()
    ]
    assert_same_rows(
        run(
            market.team_value_change,
            team_docs=docs_of(*teams, {"team_url": "c/12020", "season": 2020}),
        ),
        [
            ("c", 2018, 0.0, None, None, None),
            ("c", 2019, 50.0, 0.0, 50.0, None),
            ("c", 2021, 80.0, None, None, None),
            ("c", 2022, 60.0, 80.0, -20.0, -25.0),
        ],
    )


def test_transfer_season_runs_from_1_july_to_30_june(run):
    values_by_date = {
        "Jun 30, 2022": "1",
        "Jul 1, 2022": "20",
        "Jun 30, 2023": "300",
        "Jul 1, 2023": "4000",
        "Feb 30, 2023": "5",
    }
    rows = squad_rows(
        *[
            {"joined_text": joined_date, "value_text": value, "signed_from": " X "}
            for joined_date, value in values_by_date.items()
        ]
    )
    assert_same_rows(
        run(market.transfer_flows, squad_rows=rows),
        [("X", "Aland", "North", 2, 1, 320.0, date(2023, 6, 30))],
    )


def test_nationality_mix_ignores_duplicate_and_missing_flags(run):
    rows = squad_rows(
        {"flags": ["Aland", " Aland", "Corvia"]},
        {"flags": ["Aland"]},
        {"flags": [" ", None]},
        {},
    )
    assert_same_rows(
        run(market.nationality_mix, squad_rows=rows).drop(
            "country_name", "league_name"
        ),
        [("Aland", 2, 1.5, 0.75, False), ("Corvia", 1, 0.5, 0.25, True)],
    )


def test_player_careers_are_keyed_by_name_and_birth_date(run):
    def make_player_row(url, value, birth_text="Mar 5, 1998 (24)"):
        return {
            "player_name": "Ann",
            "birth_text": birth_text,
            "team_url": url,
            "season": int(url[-4:]),
            "value_text": value,
        }

    rows = squad_rows(
        make_player_row("z/2019", "€2k"),
        make_player_row("z/2022", "-"),
        make_player_row("y/2022", "€1k"),
        make_player_row("x/2023", "1x", "Mar 6, 1998"),
    )
    assert_same_rows(
        run(market.player_careers, squad_rows=rows),
        [
            ("Ann", date(1998, 3, 5), 2019, 2022, 2, 2, 2000.0, "y/2022"),
            ("Ann", date(1998, 3, 6), 2023, 2023, 1, 1, None, "x/2023"),
        ],
    )


def test_null_season_joins_on_name_but_not_on_composite_key(run):
    team_docs = docs_of(
        {"team_name": "A"},
        {"team_name": " A"},
        {"team_name": "A", "season": None},
        {"team_name": "B"},
    )
    detail_docs = docs_of(
        {"team_name": "A", "players": [{}] * 3},
        {"team_name": "A", "players": [{}], "season": 2021},
        {"team_name": "B"},
        {"team_name": "C", "players": [{}]},
    )
    assert_same_rows(
        run(quality.name_join_fanout, team_docs=team_docs, detail_docs=detail_docs),
        [("A", 3, 4, 12, 6), ("B", 1, 0, 0, 0)],
    )


def test_leagues_with_same_name_match_same_teams(run):
    leagues = league_docs(
        ("North", "a", "2", "40", "100"),
        ("North ", "b", "1", "-", "-"),
        ("South", "c", "1", "1", "5"),
    )
    teams = docs_of(
        {"team_url": "x", "squad_size": "20", "total_market": "70"},
        {"team_url": "y", "squad_size": "-", "total_market": "-"},
        {"team_url": "z", "squad_size": "9", "total_market": "9", "season": 2021},
    )
    assert_same_rows(
        run(quality.reconcile_league_totals, league_docs=leagues, team_docs=teams),
        [
            ("a", 2.0, 40.0, 100.0, 2, 20.0, 70.0, -30.0),
            ("b", 1.0, None, None, 2, 20.0, 70.0, None),
            ("c", 1.0, 1.0, 5.0, 0, 0.0, 0.0, -5.0),
        ],
    )


def test_unnamed_members_are_counted_and_unlisted_squad_has_null_differences(run):
    rows = squad_rows(
        {"player_name": "Ann", "value_text": "€1k"},
        {"value_text": "1x"},
        {"team_url": "b", "value_text": "1x"},
    )
    teams = docs_of({"team_url": "a", "squad_size": "3", "total_market": "-"})
    assert_same_rows(
        run(quality.reconcile_squad_totals, squad_rows=rows, team_docs=teams),
        [
            ("a", True, 3.0, None, 2, 1000.0, -1.0, None),
            ("b", False, None, None, 1, 0.0, None, None),
        ],
    )
