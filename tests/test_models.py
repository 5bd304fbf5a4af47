"""Test clustering, PCA and regression against NumPy references and expected invariants."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pitchside.entities.entities_sql import COMPLETE_TEAMS, CURRENT_PLAYERS
from pitchside.functions.notations_sql import number
from pitchside.operators.clustering import find_elbow, fit_kmeans, label_clusters
from pitchside.operators.features import fit_moments
from pitchside.plans import segments, valuation
from pitchside.schemas import TEAM_METRICS
from tests import handmade
from tests.compare import assert_same_rows, read_rows, collect_rows, run_sql

FEATURES = list(valuation.FEATURES)
TEAM_JOBS = [
    segments.team_pca,
    segments.cluster_teams,
    segments.cluster_profiles,
    segments.elbow_curve,
    segments.choose_cluster_count,
    segments.refine_value_tiers,
    valuation.split_teams,
    valuation.evaluate_market_model,
    valuation.score_latest_season,
]


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def load_complete_teams(data_dir):
    return run_sql(f"FROM {COMPLETE_TEAMS} ORDER BY doc_id, pos", data_dir).to_pandas()


def to_sorted_pandas(df):
    return df.toPandas().sort_values(
        [name for name in ("doc_id", "pos", "player_pos") if name in df.columns],
        ignore_index=True,
    )


def z_scores(teams):
    values = teams[list(TEAM_METRICS)].to_numpy()
    return (values - values.mean(axis=0)) / values.std(axis=0)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def run_lloyd(points, labels):
    for _ in range(300):
        sq_distances = squared_distances_to_centroids(points, labels)
        labels, prev_labels = np.unique(labels)[sq_distances.argmin(axis=1)], labels
        if (labels == prev_labels).all():
            break
    return labels, sq_distances.min(axis=1)


def find_best_inertia(points, k):
    rng, inertias = np.random.default_rng(k), []
    for _ in range(6):
        sq_distances = ((points - rng.choice(points)) ** 2).sum(axis=1)[None]
        while len(sq_distances) < k:
            centroid = rng.choice(
                points, p=sq_distances.min(axis=0) / sq_distances.min(axis=0).sum()
            )
            sq_distances = np.vstack(
                [sq_distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        inertias.append(run_lloyd(points, sq_distances.argmin(axis=0))[1].sum())
    return min(inertias)


def fit_least_squares(train, features, target):
    scale = train[features].std().to_numpy()
    design_matrix = np.column_stack([np.ones(len(train)), train[features] / scale])
    return np.linalg.lstsq(design_matrix, train[target], rcond=None)[0] / [1, *scale]


def predict_least_squares(train, rows, features=FEATURES, target="total_market"):
    intercept, *coefficients = fit_least_squares(train, features, target)
    return intercept + rows[features].to_numpy() @ coefficients


@pytest.mark.parametrize(
    "job", [*TEAM_JOBS, valuation.player_value_model], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, no_data, job):
    assert job(spark, no_data).isEmpty()


@pytest.mark.parametrize("job", TEAM_JOBS, ids=lambda job: job.__name__)
def test_identical_teams_produce_no_errors_or_nans(spark, tmp_path, job):
    data_dir = handmade.write_tables(
        tmp_path, team_docs=handmade.make_team_docs([(20, 25.1, 3, 7, 140)] * 7)
    )
    result = collect_rows(job(spark, data_dir))
    assert len(result) in (1, 7) and not any(
        value != value for row in result for value in row
    )


def test_principal_components(spark, data):
    points = z_scores(load_complete_teams(data))
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    result = to_sorted_pandas(segments.team_pca(spark, data))
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], points @ components[:2].T, atol=1e-8
    )
    np.testing.assert_allclose(
        result[["pc1_share", "pc2_share"]].drop_duplicates(),
        [(singular_values**2 / (singular_values**2).sum())[:2]],
    )


def test_cluster_assignments_and_profiles(spark, data, out_dir):
    teams = load_complete_teams(data)
    points = z_scores(teams)
    labels = to_sorted_pandas(
        segments.cluster_teams(spark, data, out_dir)
    ).cluster.to_numpy()
    sq_distances = squared_distances_to_centroids(points, labels)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert sq_distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.05 * find_best_inertia(points, 3)

    clusters = teams[list(TEAM_METRICS)].groupby(labels)
    assert (
        list(clusters.groups) == [0, 1, 2]
        and clusters.total_market.mean().is_monotonic_increasing
    )
    size_ranks = clusters.size().rank(method="first", ascending=False).astype(int)
    expected = [
        (label, len(rows), int(size_ranks[label]), *rows.mean())
        for label, rows in clusters
    ]
    assert_same_rows(segments.cluster_profiles(spark, data), expected)
    projection_df = spark.read.parquet(f"{out_dir}/charts/cluster_plane").dropna(
        subset=["pc1", "pc2"]
    )
    assert list(to_sorted_pandas(projection_df).cluster) == list(labels)


def test_elbow_curve(spark, data):
    points = z_scores(load_complete_teams(data))
    ks, sizes, inertias = zip(*sorted(collect_rows(segments.elbow_curve(spark, data))))
    assert ks == tuple(range(1, 11)) and set(sizes) == {len(points)}
    assert inertias[0] == pytest.approx(5 * len(points)) and list(inertias) == sorted(
        inertias, reverse=True
    )
    for k, inertia in zip(ks, inertias):
        assert 0.8 <= inertia / find_best_inertia(points, k) <= 1.1


def test_centroids_equal_cluster_means(spark):
    values = np.random.default_rng(2).lognormal(0, 0.6, (20_000, 3))
    df = spark.createDataFrame(pa.table(dict(zip("abc", values.T))))
    moments = fit_moments(df, list("abc"))
    for k, model in fit_kmeans(df, moments, [1, 2, 5]).items():
        labeled = label_clusters(df, moments, model, "a").toArrow().to_pandas()
        points, labels = (
            labeled[list("abc")].to_numpy() - values.mean(axis=0)
        ) / values.std(axis=0), labeled.cluster
        means = [points[labels == label].mean(axis=0) for label in range(k)]
        np.testing.assert_allclose(
            model.centers[model.centers[:, 0].argsort()], means, atol=1e-9
        )
        assert (
            squared_distances_to_centroids(points, labels).argmin(axis=1) == labels
        ).mean() >= 0.995


def test_recovers_synthetic_cluster_count_and_labels(spark, tmp_path):
    rng = np.random.default_rng(5)
    labels = np.repeat(np.arange(4), [150, 90, 40, 20])
    metrics = (
        100 * np.eye(5)[labels]
        + np.outer(labels, [0, 0, 0, 0, 50])
        + rng.normal(20, 2, (300, 5))
    ).round(1)
    result = to_sorted_pandas(
        segments.choose_cluster_count(
            spark,
            handmade.write_tables(tmp_path, team_docs=handmade.make_team_docs(metrics)),
        )
    )
    assert (
        set(result.k) == {4}
        and list(result.cluster) == list(labels)
        and result.explained_share.min() > 0.95
    )


def test_cluster_count_is_capped_at_distinct_team_count(spark, tmp_path):
    data_dir = handmade.write_tables(
        tmp_path,
        team_docs=handmade.make_team_docs(
            [(20, 25, 3, 7, 140), (20, 25, 3, 9, 100)] * 3
        ),
    )
    assert_same_rows(segments.elbow_curve(spark, data_dir), [(1, 6, 12.0), (2, 6, 0.0)])
    assert (
        list(to_sorted_pandas(segments.cluster_teams(spark, data_dir)).cluster)
        == [1, 0] * 3
    )
    assert set(segments.choose_cluster_count(spark, data_dir).toPandas().k) == {2}


def test_elbow_of_linear_curve_is_smallest_k():
    assert find_elbow({1: 30.0, 2: 20.0, 3: 10.0}) == 1
    assert find_elbow({1: 100.0, 2: 60.0, 3: 12.0, 4: 10.0, 5: 9.0}) == 3


def test_value_tiers(spark, data):
    teams = load_complete_teams(data)
    initial_labels = (
        3
        * (teams.total_market.rank(method="first").astype(int).to_numpy() - 1)
        // len(teams)
    )
    labels, sq_distances = run_lloyd(z_scores(teams), initial_labels)
    result = to_sorted_pandas(segments.refine_value_tiers(spark, data))
    assert list(result.start_cluster) == list(initial_labels) and list(
        result.cluster
    ) == list(labels)
    np.testing.assert_allclose(result.distance, np.sqrt(sq_distances), atol=1e-9)


def test_empty_tier_is_not_reinitialized(spark, tmp_path):
    metrics = [(20, 25, 3, 7, value) for value in (1, 1, 1, 9, 9, 9)]
    result = to_sorted_pandas(
        segments.refine_value_tiers(
            spark,
            handmade.write_tables(tmp_path, team_docs=handmade.make_team_docs(metrics)),
        )
    )
    assert list(result.start_cluster) == [0, 0, 1, 1, 2, 2] and list(
        result.cluster
    ) == [0, 0, 0, 2, 2, 2]


@pytest.mark.parametrize(
    "job",
    [segments.cluster_teams, segments.elbow_curve, valuation.split_teams],
    ids=lambda job: job.__name__,
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, medium_data, tmp_path, settings, job
):
    expected = collect_rows(job(spark, medium_data))
    docs = read_rows(medium_data, "team_docs")[::-1]
    for part in range(3):
        handmade.write_rows(
            tmp_path / "team_docs.parquet" / f"{part}.parquet",
            "team_docs",
            docs[part::3],
        )
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_same_rows(job(spark, str(tmp_path)), expected)


def test_market_model(spark, data):
    teams = load_complete_teams(data)
    r2 = float(
        1
        - ((teams.total_market - predict_least_squares(teams, teams)) ** 2).mean()
        / teams.total_market.var(ddof=0)
    )
    terms = zip(
        ["intercept", *FEATURES],
        fit_least_squares(teams, FEATURES, "total_market").tolist(),
    )
    assert_same_rows(
        valuation.fit_market_model(spark, data),
        [(*term, len(teams), r2) for term in terms],
        tolerance=1e-7,
    )


def test_market_model_handles_exact_fit_and_collinear_features(spark, tmp_path):
    samples = np.random.default_rng(1).integers(1, 40, (12, 4)).tolist()
    exact_docs = handmade.make_team_docs(
        [(a, b, c, d, 3 + 2 * a - b) for a, b, c, d in samples]
    )
    expected = [
        (term, float(value), 12, 1.0)
        for term, value in zip(["intercept", *FEATURES], (3, 2, -1, 0, 0))
    ]
    assert_same_rows(
        valuation.fit_market_model(
            spark, handmade.write_tables(tmp_path / "exact", team_docs=exact_docs)
        ),
        expected,
    )

    collinear_docs = handmade.make_team_docs(
        [(a, b, a + b, d, c) for a, b, c, d in samples]
    )
    result = valuation.fit_market_model(
        spark, handmade.write_tables(tmp_path / "dependent", team_docs=collinear_docs)
    )
    assert collect_rows(result.drop("term")) == [(None, 12, None)] * 5


def test_holdout_evaluation(spark, data, out_dir):
    teams = load_complete_teams(data)
    result = to_sorted_pandas(valuation.evaluate_market_model(spark, data, out_dir))
    is_test = (result.split == "test").to_numpy()
    assert is_test.sum() == math.ceil(len(teams) / 5)
    assert list(result.split) == list(
        to_sorted_pandas(valuation.split_teams(spark, data)).split
    )
    np.testing.assert_allclose(
        result.predicted, predict_least_squares(teams[~is_test], teams), rtol=1e-7
    )
    mse = ((result.actual - result.predicted)[is_test] ** 2).mean()
    r2 = 1 - mse / result.actual[is_test].var(ddof=0)
    np.testing.assert_allclose(
        result[["test_mse", "test_r2"]].drop_duplicates(), [[mse, r2]]
    )

    assert spark.read.json(f"{out_dir}/model_scores").first().r2 == f"{r2:.2f}"
    chart_df = (
        spark.read.parquet(f"{out_dir}/charts/actual_against_predicted")
        .groupBy("target_min", "target_max")
        .count()
    )
    assert collect_rows(chart_df) == [
        (teams.total_market.min(), teams.total_market.max(), is_test.sum())
    ]


def test_train_test_split_is_balanced(spark, medium_data):
    teams = load_complete_teams(medium_data)
    is_test = (
        to_sorted_pandas(valuation.split_teams(spark, medium_data)).split == "test"
    )
    for mask in (
        teams.index < len(teams) / 2,
        teams.total_market < teams.total_market.median(),
        teams.season < 2022,
    ):
        assert is_test.groupby(mask).mean().between(0.17, 0.23).all()


def test_latest_season_is_scored_by_model_trained_on_prior_seasons(spark, data):
    teams = load_complete_teams(data)
    latest_teams = teams[teams.season == teams.season.max()]
    expected = predict_least_squares(
        teams[teams.season < teams.season.max()], latest_teams
    )
    result = to_sorted_pandas(valuation.score_latest_season(spark, data))
    np.testing.assert_allclose(result.predicted, expected, rtol=1e-7)
    np.testing.assert_allclose(
        result.residual, latest_teams.total_market - expected, rtol=1e-6
    )


def test_player_value_model_beats_linear_baseline_on_holdout_teams(spark, medium_data):
    query = f"""SELECT doc_id, pos, player_pos, ln(market_value) AS actual, age, minutes_played,
                           {number("national_players_num")} AS nationals
                    FROM {CURRENT_PLAYERS} WHERE market_value > 0 ORDER BY ALL"""
    players = run_sql(query, medium_data).to_pandas().dropna(ignore_index=True)
    result = to_sorted_pandas(valuation.player_value_model(spark, medium_data))
    np.testing.assert_allclose(result.actual, players.actual)
    team_splits = result.groupby(["doc_id", "pos"]).split
    assert team_splits.nunique().max() == 1 and (
        team_splits.first() == "test"
    ).sum() == math.ceil(len(team_splits) / 5)
    is_test = result.split == "test"
    baseline = predict_least_squares(
        players[~is_test],
        players[is_test],
        ["age", "minutes_played", "nationals"],
        "actual",
    )
    assert ((result.actual - result.predicted)[is_test] ** 2).mean() <= (
        (players.actual[is_test] - baseline) ** 2
    ).mean()


def test_holdout_targets_do_not_leak_into_predictions(spark, odd_data, tmp_path):
    before = to_sorted_pandas(valuation.player_value_model(spark, odd_data))
    holdout_keys = set(
        before.query("split == 'test'")[["doc_id", "pos", "player_pos"]].itertuples(
            index=False
        )
    )
    docs = {doc["doc_id"]: doc for doc in read_rows(odd_data, "detail_docs")}
    for doc_id, pos, player_pos in holdout_keys:
        docs[doc_id]["teams"][pos]["players"][player_pos]["market_value"] *= 1000
    after = to_sorted_pandas(
        valuation.player_value_model(
            spark, handmade.write_tables(tmp_path, detail_docs=docs.values())
        )
    )
    assert holdout_keys and before.predicted.notna().all()
    np.testing.assert_allclose(after.predicted, before.predicted)
