"""Full-batch k-means, implemented as iterative Spark aggregations.

MLlib's estimator samples its initial centers per partition, supports neither custom initial centers nor k = 1, and
scans the data separately for each k. Here initialisation depends only on the values, so a rerun on any cluster gives
the same labels, and a single scan updates every k of an elbow curve.

Every step is a full pass over the points: k-means|| sampling (Bahmani et al., 2012), weighting the sampled
candidates, and Lloyd's iterations until each k has converged.
"""

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.features import Moments, standardize
from pitchside.operators.sampling import SEED, random_key, derive_random_bits
from pitchside.workspace import materialize

MAX_ITERATIONS = 300

# A clustering has converged when an iteration shifts its centers by at most SHIFT_TOLERANCE (sum of squared shifts in
# z-score units) and reassigns at most a MOVED_TOLERANCE fraction of the rows.
SHIFT_TOLERANCE, MOVED_TOLERANCE = 1e-4, 0.005

_SEEDING_PASSES, _DRAWS_PER_PASS = 4, 32
_DIRECT_COLLECT_TASKS = 256


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each point to the nearest of ``sites``. ``centers`` holds the resulting cluster means.

    An empty cluster has a NaN center and remains empty in later iterations.
    """

    sites: np.ndarray
    sizes: np.ndarray
    centers: np.ndarray
    inertia: float
    moved: float

    def has_converged(self) -> bool:
        shift = ((self.centers - self.sites) ** 2).sum()
        return (
            shift <= SHIFT_TOLERANCE
            and self.moved <= MOVED_TOLERANCE * self.sizes.sum()
        )


def _squared_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per site and one column per point. NaN sites have infinite distance."""
    filled_sites = np.where(np.isnan(sites), np.inf, sites)
    distances = np.zeros((len(sites), points.shape[1]))
    for point_coords, site_coords in zip(points, filled_sites.T):
        diff = point_coords - site_coords[:, None]
        distances += np.square(diff, out=diff)
    return distances


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the points, weights and random keys of each block."""
    for batch in batches:
        for packed in batch.column(0):
            block = np.frombuffer(packed.as_buffer()).reshape(dimensions + 2, -1)
            yield block[:dimensions], block[dimensions], block[dimensions + 1]


def _block_totals(
    points: np.ndarray,
    weights: np.ndarray,
    sites: np.ndarray,
    earlier: np.ndarray | None,
) -> np.ndarray:
    """Return a block's weighted totals per cluster: size, reassigned points, squared distance and coordinates."""
    distances = _squared_distances(points, sites)
    labels = distances.argmin(axis=0)
    reassigned = (
        1.0
        if earlier is None
        else labels != _squared_distances(points, earlier).argmin(axis=0)
    )
    terms = [1.0, reassigned, distances.min(axis=0), *points]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(sites)) for term in terms]
    )


def _clustering_from_totals(sites: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes, reassigned, sums_of_squares = totals[:, :3].T
    centers = totals[:, 3:] / np.where(sizes > 0, sizes, np.nan)[:, None]
    inertia = sums_of_squares.sum() - np.nansum(
        sizes * ((centers - sites) ** 2).sum(axis=1)
    )
    return Clustering(
        sites, sizes, centers, max(float(inertia), 0.0), float(reassigned.sum())
    )


def _run_lloyd_iteration(
    blocks: DataFrame, site_pairs: Sequence[tuple[np.ndarray, np.ndarray | None]]
) -> list[Clustering]:
    """Compute a clustering for each (current sites, previous sites) pair in a single pass over the points."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for points, weights, _ in _unpack_blocks(batches, site_pairs[0][0].shape[1]):
            block_totals = np.concatenate(
                [_block_totals(points, weights, *pair) for pair in site_pairs]
            ).ravel()
            totals = block_totals if totals is None else totals + block_totals
        if totals is not None:
            yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    partial_totals = blocks.mapInArrow(aggregate_partition, "slot bigint, total double")
    if blocks.rdd.getNumPartitions() > _DIRECT_COLLECT_TASKS:
        partial_totals = partial_totals.groupBy("slot").agg(F.sum("total"))
    slots, values = zip(*partial_totals.collect())
    end_offsets = np.cumsum([len(sites) for sites, _ in site_pairs])
    totals = np.split(
        np.bincount(slots, values).reshape(end_offsets[-1], -1), end_offsets[:-1]
    )
    return [
        _clustering_from_totals(sites, cluster_totals)
        for (sites, _), cluster_totals in zip(site_pairs, totals)
    ]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "block": [
                    np.array([column.to_numpy() for column in batch.columns]).tobytes()
                ]
            }
        )


@contextmanager
def _cached_blocks(points: DataFrame) -> Iterator[DataFrame]:
    """Cache coordinates, weights and random keys as dense blocks to avoid converting rows on every pass."""
    blocks = points.mapInArrow(_pack_blocks, "block binary").persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _run_until_converged(
    blocks: DataFrame, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialisation until it converges or the next iteration would empty a cluster."""
    clusterings = _run_lloyd_iteration(blocks, [(sites, None) for sites in starts])
    active_indices = [i for i, sites in enumerate(starts) if len(sites) > 1]
    for _ in range(MAX_ITERATIONS):
        if not active_indices:
            break
        updated = _run_lloyd_iteration(
            blocks,
            [(clusterings[i].centers, clusterings[i].sites) for i in active_indices],
        )
        accepted = {
            i: clustering
            for i, clustering in zip(active_indices, updated)
            if clustering.sizes.all()
        }
        clusterings = [
            accepted.get(i, clustering) for i, clustering in enumerate(clusterings)
        ]
        active_indices = [
            i for i, clustering in accepted.items() if not clustering.has_converged()
        ]
    return clusterings


def _sample_distant_points(
    blocks: DataFrame, candidates: np.ndarray, count: int, stream: int
) -> np.ndarray:
    """Sample up to ``count`` new points, in proportion to weight times squared distance to the nearest candidate.

    Each point gets an exponential waiting time at that rate, derived deterministically from its random key, and the
    points with the smallest times are selected.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points, weights, keys in _unpack_blocks(batches, candidates.shape[1]):
            rates = weights * (
                _squared_distances(points, candidates).min(axis=0)
                if len(candidates)
                else 1.0
            )
            eligible = np.flatnonzero(rates)
            wait_times = (
                -np.log(
                    (
                        (derive_random_bits(keys[eligible], np.array([stream])) >> 12)
                        + 0.5
                    )
                    / 2**52
                )
                / rates[eligible]
            )
            selected = np.argsort(wait_times)[:count]
            coordinates = pa.array(
                points.T[eligible[selected]].tolist(), pa.list_(pa.float64())
            )
            yield pa.record_batch({"wait": wait_times[selected], "point": coordinates})

    samples = blocks.mapInArrow(
        sample_partition, "wait double, point array<double>"
    ).orderBy("wait", "point")
    return np.array([row.point for row in samples.take(count)]).reshape(
        -1, candidates.shape[1]
    )


def _init_centers_by_ward(candidate_clusters: Clustering) -> dict[int, np.ndarray]:
    """Return initial centers for every k by repeatedly merging the pair that adds the least inertia (Ward, 1963)."""
    sizes = candidate_clusters.sizes
    centers = candidate_clusters.centers
    centers_by_k = {len(sizes): centers}
    while len(sizes) > 1:
        merge_costs = (
            _squared_distances(centers.T, centers)
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        )
        np.fill_diagonal(merge_costs, np.inf)
        pair = np.argwhere(merge_costs <= merge_costs.min() * (1 + 1e-9))[0]
        merged = np.average(centers[pair], axis=0, weights=sizes[pair])
        centers = np.vstack([np.delete(centers, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
        centers_by_k[len(sizes)] = centers
    return centers_by_k


def _extend_centers(
    centers: np.ndarray, candidate_clusters: Clustering, k: int
) -> np.ndarray:
    """Extend ``centers`` to ``k`` by greedily adding the candidate with the largest weighted squared distance."""
    while len(centers) < k:
        farthest = (
            candidate_clusters.sizes
            * _squared_distances(candidate_clusters.sites.T, centers).min(axis=0)
        ).argmax()
        centers = np.vstack([centers, candidate_clusters.sites[farthest]])
    return centers


def fit_kmeans(
    df: DataFrame, moments: Moments, ks: Sequence[int], seed: int = SEED
) -> dict[int, Clustering]:
    """Cluster the z-scores of ``df`` for each k, capped at the distinct point count. Inertia never increases with k."""
    if moments.n == 0:
        return {}
    distinct_points = df.groupBy(*moments.cols).agg(
        F.count("*").cast("double").alias("weight")
    )
    sampling_key = random_key(moments.cols, seed).cast("double").alias("draw")
    with _cached_blocks(
        standardize(materialize(distinct_points), moments).select(
            *moments.z_names, "weight", sampling_key
        )
    ) as blocks:
        candidates = np.empty((0, len(moments.cols)))
        for stream in range(_SEEDING_PASSES):
            new_candidates = _sample_distant_points(
                blocks, candidates, max(_DRAWS_PER_PASS, *ks), stream
            )
            candidates = np.unique(np.vstack([candidates, new_candidates]), axis=0)
        [candidate_clusters] = _run_lloyd_iteration(blocks, [(candidates, None)])
        ks, initial_centers = sorted(
            {min(k, len(candidates)) for k in ks}
        ), _init_centers_by_ward(candidate_clusters)
        clusterings = dict(
            zip(ks, _run_until_converged(blocks, [initial_centers[k] for k in ks]))
        )
        for prev_k, k in pairwise([None, *ks]):
            if not clusterings[k].sizes.all():
                [clusterings[k]] = _run_until_converged(
                    blocks, [_extend_centers(candidates[:1], candidate_clusters, k)]
                )
            if prev_k and clusterings[k].inertia > clusterings[prev_k].inertia:
                [clusterings[k]] = _run_until_converged(
                    blocks,
                    [
                        _extend_centers(
                            clusterings[prev_k].centers, candidate_clusters, k
                        )
                    ],
                )
    return clusterings


def assign_nearest(
    df: DataFrame, cols: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add ``cluster``, the index of the nearest center (the lowest on ties), and the Euclidean ``distance`` to it."""
    squared_distances = [
        (
            F.lit(float("inf"))
            if np.isnan(center).any()
            else reduce(
                operator.add,
                [
                    (F.col(name) - coord) * (F.col(name) - coord)
                    for name, coord in zip(cols, center.tolist())
                ],
            )
        )
        for center in centers
    ]
    min_squared = F.array_min("_squares")
    nearest = {
        "cluster": (F.array_position("_squares", min_squared) - 1).cast("int"),
        "distance": F.sqrt(min_squared),
    }
    return (
        df.withColumn("_squares", F.array(*squared_distances))
        .withColumns(nearest)
        .drop("_squares")
    )


def label_clusters(
    df: DataFrame, moments: Moments, clustering: Clustering | None, order_by: str
) -> DataFrame:
    """Add each row's ``cluster``, numbering clusters from 0 in ascending order of their ``order_by`` mean."""
    if clustering is None:
        return df.withColumn("cluster", F.lit(0))
    cluster_ranks = (
        clustering.centers[:, moments.cols.index(order_by)]
        .argsort(kind="stable")
        .argsort()
        .tolist()
    )
    assigned = assign_nearest(
        standardize(df, moments), moments.z_names, clustering.sites
    )
    return assigned.select(
        *df.columns, F.lit(cluster_ranks)[F.col("cluster")].alias("cluster")
    )


def kmeans_assign(
    df: DataFrame, moments: Moments, k: int, order_by: str, seed: int = SEED
) -> DataFrame:
    """Fit ``k`` clusters, or fewer if there are fewer distinct points, and add each row's ``cluster``."""
    clusterings = fit_kmeans(df, moments, [k], seed)
    return label_clusters(df, moments, next(iter(clusterings.values()), None), order_by)


def find_elbow(inertia: dict[int, float]) -> int:
    """Return the k whose inertia lies farthest below the straight line between the endpoints of the curve."""
    min_k, max_k = min(inertia), max(inertia)
    slope = (inertia[max_k] - inertia[min_k]) / max(max_k - min_k, 1)
    return max(
        sorted(inertia), key=lambda k: inertia[min_k] + slope * (k - min_k) - inertia[k]
    )


def refine_clusters(
    df: DataFrame,
    cols: Sequence[str],
    start: str,
    k: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run Lloyd's algorithm from the ``start`` labels until no row is reassigned; add ``cluster`` and ``distance``."""
    centers = np.full((k, len(cols)), np.nan)
    prev_centers = None
    for label, *mean in df.groupBy(start).avg(*cols).collect():
        centers[label] = mean
    if not np.isnan(centers).all():
        with _cached_blocks(
            df.select(*cols, F.lit(1.0).alias("weight"), F.lit(0.0).alias("draw"))
        ) as blocks:
            for _ in range(max_iterations - 1):
                [clustering] = _run_lloyd_iteration(blocks, [(centers, prev_centers)])
                if clustering.moved == 0:
                    break
                centers, prev_centers = clustering.centers, centers
    return assign_nearest(df, cols, centers)
