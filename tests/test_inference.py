"""Test hypothesis tests, reports, sketches and resampling against pandas and NumPy references."""

import math
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from pitchside.entities.entities_sql import SQUAD_MEMBERS, TYPED_TEAMS
from pitchside.functions import notations_sql as notation
from pitchside.plans import player_statistics, reports, team_statistics
from pitchside.schemas import LEAGUE_SEASON_KEY, TEAM_FIELDS, TEAM_METRICS
from tests import handmade
from tests.compare import assert_same_rows, collect_rows, run_sql


def load_typed_teams(data_dir):
    teams = run_sql(f"FROM {TYPED_TEAMS} ORDER BY doc_id, pos", data_dir).to_pandas()
    return teams.astype({"season": float})


def regularized_incomplete_beta(x, a, b):
    """Evaluate the regularized incomplete beta function using its power series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - regularized_incomplete_beta(1 - x, b, a)
    total, term, n = 1.0, 1.0, 0
    while term > 1e-17 * total:
        term *= (a + b + n) / (a + 1 + n) * x
        total, n = total + term, n + 1
    log_factor = (
        a * math.log(x)
        + b * math.log1p(-x)
        + math.lgamma(a + b)
        - math.lgamma(a + 1)
        - math.lgamma(b)
    )
    tail = math.exp(log_factor) * total
    return tail if tail >= 1e-300 else 0.0


def reference_correlation(pairs):
    if len(pairs) < 3:
        return len(pairs), None, None
    r = float(pairs.corr().iloc[0, 1])
    return (
        len(pairs),
        r,
        regularized_incomplete_beta(1 - r * r, (len(pairs) - 2) / 2, 0.5),
    )


def reference_anova(teams, metric):
    rows = teams[["league_name", metric]].dropna()
    if rows.empty:
        return 0, 0, None, None, None, None
    n = len(rows)
    num_groups = rows.league_name.nunique()
    means = rows.groupby("league_name")[metric].transform("mean")
    ss_between = float(((means - rows[metric].mean()) ** 2).sum())
    ss_within = float(((rows[metric] - means) ** 2).sum())
    f_statistic = ss_between / (num_groups - 1) / (ss_within / (n - num_groups))
    return (
        n,
        num_groups,
        ss_between,
        ss_within,
        f_statistic,
        regularized_incomplete_beta(
            ss_within / (ss_between + ss_within),
            (n - num_groups) / 2,
            (num_groups - 1) / 2,
        ),
    )


def get_market_values(teams):
    return teams[["avg_market", "total_market"]].dropna()


def test_anova(spark, any_data):
    teams = load_typed_teams(any_data)
    assert_same_rows(
        team_statistics.league_anova(spark, any_data),
        [(name, *reference_anova(teams, name)) for name in TEAM_METRICS],
    )


def test_pearson(spark, any_data):
    teams = load_typed_teams(any_data)
    expected = [
        (x, y, *reference_correlation(teams[[x, y]].dropna()))
        for x, y in combinations(TEAM_METRICS, 2)
    ]
    assert_same_rows(team_statistics.pearson_tests(spark, any_data), expected)


def test_spearman(spark, any_data):
    expected = reference_correlation(
        get_market_values(load_typed_teams(any_data)).rank()
    )
    assert_same_rows(team_statistics.spearman_test(spark, any_data), [expected])


def test_team_report(spark, any_data, out_dir):
    teams = load_typed_teams(any_data)
    metrics = teams[list(TEAM_METRICS)]
    summary = (
        teams[["season", *TEAM_METRICS]]
        .describe()
        .rename({"25%": "q1", "50%": "median", "75%": "q3"})
    )
    test_results = {
        "anova": zip("fp", reference_anova(teams, "avg_market")[-2:]),
        "pearson": zip("rp", reference_correlation(get_market_values(teams))[1:]),
        "spearman": zip(
            "rp", reference_correlation(get_market_values(teams).rank())[1:]
        ),
    }
    expected = [
        *[
            ("describe", item, measure, value)
            for item in summary
            for measure, value in summary[item].items()
        ],
        *[
            ("nulls", item, "count", teams[item].isna().sum())
            for item in (*LEAGUE_SEASON_KEY, *TEAM_FIELDS)
        ],
        *[("skewness", item, "skew", value) for item, value in metrics.skew().items()],
        *[
            ("correlation", item, other, value)
            for item in metrics
            for other, value in metrics.corr()[item].items()
        ],
        *[
            (section, "avg_market", measure, value)
            for section, results in test_results.items()
            for measure, value in results
        ],
    ]
    expected = [
        (*key, None if pd.isna(value) else float(value)) for *key, value in expected
    ]
    assert_same_rows(reports.team_report(spark, any_data, out_dir), expected)
    if not teams.empty:
        sections = (
            spark.read.parquet(f"{out_dir}/reports/teams").toPandas().groupby("section")
        )
        assert sections.size()["league_stats"] == 12 * teams.league_name.nunique()
        assert (
            sections.size()["cluster_members"]
            == sections.figure.sum()["cluster_sizes"]
            == len(metrics.dropna())
        )
        assert sections.size()["cluster_means"] == 15
        assert set(sections.get_group("regression").measure) == {"mse", "r2"}


def test_league_report_overwrites_previous_output(spark, medium_data, no_data, out_dir):
    reports.league_report(spark, medium_data, out_dir)
    report_df = spark.read.parquet(f"{out_dir}/reports/leagues")
    assert (
        report_df.filter(
            "section = 'outliers' AND league_url IS NOT NULL AND total_value IS NOT NULL"
        ).count()
        > 0
    )
    assert all(
        float(row.text) == pytest.approx(row.figure, abs=0.005) and row.text[-3] == "."
        for row in report_df.filter("section = 'summary'").collect()
    )
    reports.league_report(spark, no_data, out_dir)
    assert not Path(out_dir, "reports/leagues/section=outliers").exists()


def test_approx_quartiles_are_within_error_bounds(spark, any_data):
    metrics = f"{notation.value('value_text')} AS market_value, {notation.parse_height('height_text')} AS height_cm"
    query = f"SELECT player_position, {metrics} FROM {SQUAD_MEMBERS} WHERE player_position <> ''"
    members = run_sql(query, any_data).to_pandas()
    groups = dict(
        list(
            members.melt("player_position")
            .query("value > 0")
            .groupby(["player_position", "variable"])
            .value
        )
    )
    result = collect_rows(player_statistics.approx_player_quartiles(spark, any_data))
    assert {row[:3] for row in result} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for position, metric, _, *quartiles in result:
        values = groups[position, metric]
        for prob, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values.values
            assert (values < quartile).mean() <= prob + 0.01 and (
                values <= quartile
            ).mean() >= prob - 0.01


def test_approx_distinct_players_is_exact_at_low_cardinality(spark, any_data):
    players_sql = f"""(SELECT {notation.map_columns(["country_name", "player_name"], notation.bare)},
                            {notation.parse_birth_date("birth_text")} AS born FROM squad_rows)"""
    query = f"""SELECT country_name, count(*), count(DISTINCT (player_name, born)) FROM {players_sql}
                    WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (country_name)"""
    assert_same_rows(
        player_statistics.approx_distinct_players(spark, any_data),
        collect_rows(run_sql(query, any_data)),
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark, tmp_path):
    rows = [
        {
            "country_name": "AB"[n % 2],
            "player_name": f"P{n // 2 + n % 2 * 20_000}",
            "birth_text": "Mar 5, 1998",
        }
        for n in range(80_000)
    ]
    estimates = []
    for name, parts in {
        "once": [rows],
        "repeated": [rows[::-1], rows[:30_000], rows[::7]],
    }.items():
        for index, part in enumerate(parts):
            handmade.write_rows(
                tmp_path / name / "squad_rows.parquet" / f"{index}.parquet",
                "squad_rows",
                part,
            )
        estimates.append(
            {
                row.country_name: row.players
                for row in player_statistics.approx_distinct_players(
                    spark, str(tmp_path / name)
                ).collect()
            }
        )
    assert (
        estimates[0]
        == estimates[1]
        == pytest.approx({"A": 40_000, "B": 40_000, None: 60_000}, rel=0.03)
    )


@pytest.fixture
def many_skewed_teams(tmp_path):
    rng = np.random.default_rng(1)
    sizes = rng.integers(15, 40, 12_000)
    metrics = [
        (size, "-", "-", value, "-")
        for size, value in zip(sizes, (sizes * rng.lognormal(8, 2, len(sizes))).round())
    ]
    return handmade.write_tables(tmp_path, team_docs=handmade.make_team_docs(metrics))
