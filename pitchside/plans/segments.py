"""Standardization, PCA and k-means clustering of teams with all five metrics present."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.teams import get_complete_teams
from pitchside.operators import clustering
from pitchside.operators.features import Moments, fit_moments, pca_project, standardize
from pitchside.operators.ordering import number_rows
from pitchside.operators.reshape import create_literal_df
from pitchside.operators.sampling import SEED
from pitchside.schemas import FILE_ORDER_COLUMNS, TEAM_METRICS
from pitchside.sources.exports import write_table
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently

NUM_CLUSTERS = 3
MAX_CLUSTERS = 10
MEMBER_NAME_COLUMNS = ("team_name", "league_name", "country_name")


def _read_complete_teams(
    spark: SparkSession, data_dir: str, *name_cols: str
) -> DataFrame:
    teams = get_complete_teams(
        read_table(spark, data_dir, "team_docs"), ["team_name"] if name_cols else []
    )
    return teams.select(*FILE_ORDER_COLUMNS, *name_cols, *TEAM_METRICS)


def standardize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each team's five metrics."""
    teams = _read_complete_teams(spark, data_dir)
    return standardize(teams, fit_moments(teams, TEAM_METRICS)).drop(*TEAM_METRICS)


def team_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's standardized metrics onto the first two principal components."""
    teams = _read_complete_teams(spark, data_dir, "team_name")
    return pca_project(teams, fit_moments(teams, TEAM_METRICS)).drop(*TEAM_METRICS)


def with_clusters(
    teams: DataFrame, moments: Moments, clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from 0 by ascending total market value. Metrics must be non-null."""
    return clustering.kmeans_assign(teams, moments, clusters, "total_market", seed)


def profile_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, mean metrics and rank by size. Ranks come from sorting a single k-element array."""
    profiles = clustered.groupBy("cluster").agg(
        F.count("*").alias("teams"), *[F.avg(name).alias(name) for name in TEAM_METRICS]
    )
    sorted_by_size = profiles.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("teams"), "*"))).alias("profiles")
    )
    return sorted_by_size.select(F.posexplode("profiles")).select(
        "col.cluster",
        "col.teams",
        (F.col("pos") + 1).alias("size_order"),
        *[f"col.{name}" for name in TEAM_METRICS],
    )


def cluster_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Return each team's cluster. Writes the assignments, partitioned by cluster, and the 2D PCA projection."""
    out_dir = resolve_output_dir(spark, out_dir, "cluster_teams")
    teams = materialize(_read_complete_teams(spark, data_dir, *MEMBER_NAME_COLUMNS))
    moments = fit_moments(teams, TEAM_METRICS)
    clustered = with_clusters(teams, moments, clusters, seed)
    projection = pca_project(clustered, moments).select(
        *FILE_ORDER_COLUMNS, "team_name", "cluster", "pc1", "pc2"
    )
    members, _ = run_concurrently(
        spark,
        lambda: write_table(
            clustered.drop(*TEAM_METRICS), f"{out_dir}/cluster_members", ["cluster"]
        ),
        lambda: write_table(projection, f"{out_dir}/charts/cluster_plane"),
    )
    return members


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Return the size and mean unscaled metrics of the clusters produced by ``cluster_teams``."""
    teams = materialize(_read_complete_teams(spark, data_dir).drop(*FILE_ORDER_COLUMNS))
    return profile_clusters(
        with_clusters(teams, fit_moments(teams, TEAM_METRICS), clusters, seed)
    )


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = MAX_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the inertia (within-cluster sum of squares) for each ``k`` up to ``clusters``."""
    teams = _read_complete_teams(spark, data_dir)
    moments = fit_moments(teams, TEAM_METRICS)
    models = clustering.fit_kmeans(teams, moments, range(1, clusters + 1), seed)
    curve = create_literal_df(
        spark, k=models.keys(), inertia=[model.inertia for model in models.values()]
    )
    return curve.select(
        F.col("k").cast("int"),
        F.lit(moments.n).cast("bigint").alias("n"),
        F.col("inertia").cast("double"),
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = MAX_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Select ``k`` with the elbow method, and return each team's cluster and the share of variance explained."""
    teams = materialize(_read_complete_teams(spark, data_dir, *MEMBER_NAME_COLUMNS))
    moments = fit_moments(teams, TEAM_METRICS)
    models = clustering.fit_kmeans(teams, moments, range(1, clusters + 1), seed)
    inertia = {
        k: models[k].inertia if k in models else 0.0 for k in range(1, clusters + 1)
    }
    k = clustering.find_elbow(inertia)
    explained_share = 1 - F.try_divide(F.lit(inertia[k]), F.lit(inertia[1]))
    clustered = clustering.label_clusters(teams, moments, models.get(k), "total_market")
    return clustered.drop(*TEAM_METRICS).withColumns(
        {"k": F.lit(k), "explained_share": explained_share}
    )


def refine_value_tiers(
    spark: SparkSession, data_dir: str, *, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means to convergence, initialized from equal-sized total market value tiers so that no seed is needed."""
    ordered, num_teams = number_rows(
        _read_complete_teams(spark, data_dir),
        ["total_market", *FILE_ORDER_COLUMNS],
        "place",
    )
    moments = fit_moments(ordered, TEAM_METRICS)
    tier = F.expr(f"int({clusters:d} * place div {max(num_teams, 1)})")
    initial_assignments = standardize(ordered, moments).withColumn(
        "start_cluster", tier
    )
    refined = clustering.refine_clusters(
        initial_assignments, moments.z_names, "start_cluster", clusters
    )
    return refined.select(*FILE_ORDER_COLUMNS, "start_cluster", "cluster", "distance")
