"""A vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbour search over one shard of vectors.

The metric is the chord (Euclidean) distance between unit vectors, which satisfies the triangle inequality and ranks
neighbours as cosine similarity does. Each node splits its vectors at the median distance from its vantage point and
records the distance range (shell) of each half. A query prunes a half if its distance to that shell, multiplied by
``factor``, exceeds the distance to its current k-th neighbour. The k-th neighbour found is therefore at most ``factor``
times as far away as the true one, and a factor of 1 gives an exact search.
"""

from dataclasses import dataclass

import numpy as np

# Upper bounds on the rounding error of a matrix product of unit vectors, and of the chord distance derived from it.
_COSINE_SLACK, _CHORD_SLACK = 1e-12, 1e-5
_VANTAGE_TRIALS, _TRIAL_VECTORS = 8, 64
_MAX_CELLS_PER_BATCH = 2**20


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two, preventing overflow without changing any cosine."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class NearestNeighbours:
    """Tracks the current top ``k`` neighbours of each query in ``ids`` and ``scores``. Empty slots score ``-inf``."""

    def __init__(self, query_ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.vectors = rescale_vectors(vectors)
        self.k = k
        self.units = _unit_vectors(self.vectors)
        self.ids = np.zeros((len(vectors), k), np.int64)
        self.scores = np.full((len(vectors), k), -np.inf)
        self.comparisons = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into each query's top ``k``, ignoring self-matches and duplicate candidates."""
        not_self = ids != self.query_ids[queries]
        affected_queries = np.unique(queries[not_self])
        queries = np.append(np.repeat(affected_queries, self.k), queries[not_self])
        ids, scores = np.append(self.ids[affected_queries], ids[not_self]), np.append(
            self.scores[affected_queries], scores[not_self]
        )
        order = np.lexsort((ids, -scores, queries))
        is_first = np.ones(len(order), bool)
        is_first[1:] = np.any(
            [
                values[order[1:]] != values[order[:-1]]
                for values in (queries, scores, ids)
            ],
            axis=0,
        )
        order = order[is_first]
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.ids[queries[order], rank], self.scores[queries[order], rank] = (
            ids[order],
            scores[order],
        )


@dataclass
class VantageTree:
    """A tree over distinct ``vectors``, stored in leaf order. Vector ``n`` has IDs ``ids[bounds[n]:bounds[n + 1]]``.

    The tree is complete: node ``n`` has children ``2n + 1`` and ``2n + 2``, each holding half of its vectors.
    ``shells`` stores the minimum and maximum distance from a node's vectors to its parent's vantage point.
    """

    vectors: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    vantage_points: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int, seed: int = 0
    ) -> "VantageTree":
        """Index all rows. Vectors are deduplicated, so many identical vectors cost a query no more than one does."""
        as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, unique_rows, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        units = _unit_vectors(rescale_vectors(vectors[unique_rows]))
        order = np.arange(len(unique_rows))
        rng = np.random.default_rng(seed)
        n_internal = 2 ** ((len(unique_rows) - 1) // leaf_size).bit_length() - 1
        vantage_points = np.empty((n_internal, units.shape[1]))
        shells = np.zeros((2 * n_internal + 1, 2))
        spans = [(0, len(unique_rows))]
        for node in range(n_internal):
            start, end = spans[node]
            members, half = units[order[start:end]], (end - start) // 2
            candidates, sample = (
                rng.choice(members, size) for size in (_VANTAGE_TRIALS, _TRIAL_VECTORS)
            )
            vantage_points[node] = candidates[
                _chord_distances(candidates @ sample.T).var(axis=1).argmax()
            ]
            distances = _chord_distances(members @ vantage_points[node])
            distance_order = np.argsort(distances)
            order[start:end] = order[start:end][distance_order]
            shells[2 * node + 1 : 2 * node + 3] = distances[
                distance_order[[[0, half - 1], [half, -1]]]
            ]
            spans += [(start, start + half), (start + half, end)]
        positions, ids = np.unique([np.argsort(order)[inverse], ids], axis=1)
        bounds = np.searchsorted(positions, np.arange(len(unique_rows) + 1))
        return cls(vectors[unique_rows[order]], ids, bounds, vantage_points, shells)

    def search(self, nearest: NearestNeighbours, factor: float) -> None:
        """Search the tree and update ``nearest``. Each query scans its own leaf first to get a pruning radius."""
        all_queries = np.arange(len(nearest.units))
        for own_leaf_pass in (True, False):
            stack = [
                (
                    0,
                    0,
                    len(self.vectors),
                    all_queries,
                    np.zeros(len(all_queries)),
                    np.ones(len(all_queries), bool),
                )
            ]
            while stack:
                node, start, end, queries, lower_bounds, on_own_path = stack.pop()
                radius = _chord_distances(nearest.scores[queries, -1])
                should_visit = (factor * (lower_bounds - _CHORD_SLACK) <= radius) & (
                    on_own_path | (not own_leaf_pass)
                )
                queries = queries[should_visit]
                lower_bounds = lower_bounds[should_visit]
                on_own_path = on_own_path[should_visit]
                if node >= len(self.vantage_points):
                    self._scan(
                        nearest, queries[on_own_path == own_leaf_pass], start, end
                    )
                elif len(queries):
                    distances = _chord_distances(
                        nearest.units[queries] @ self.vantage_points[node]
                    )
                    inner = 2 * node + 1
                    outer = 2 * node + 2
                    middle = (start + end) // 2
                    is_inner = (
                        2 * distances <= self.shells[inner, 1] + self.shells[outer, 0]
                    )
                    for child, span, in_child in (
                        (outer, (middle, end), ~is_inner),
                        (inner, (start, middle), is_inner),
                    ):
                        shell_distances = np.abs(
                            distances - distances.clip(*self.shells[child])
                        )
                        stack.append(
                            (
                                child,
                                *span,
                                queries,
                                np.maximum(lower_bounds, shell_distances),
                                on_own_path & in_child,
                            )
                        )

    def _scan(
        self, nearest: NearestNeighbours, queries: np.ndarray, start: int, end: int
    ) -> None:
        """Compare queries against a leaf, selecting candidates by matrix product and rescoring each individually."""
        if not len(queries):
            return
        leaf = rescale_vectors(self.vectors[start:end])
        n_candidates = nearest.k + 1
        units, nearest.comparisons = _unit_vectors(leaf), nearest.comparisons + len(
            queries
        ) * len(leaf)
        for batch in np.array_split(
            queries, len(queries) * len(leaf) // _MAX_CELLS_PER_BATCH + 1
        ):
            cosines = nearest.units[batch] @ units.T
            thresholds = nearest.scores[batch, -1]
            if len(
                over_limit := np.flatnonzero(
                    np.count_nonzero(cosines >= thresholds[:, None], axis=1)
                    > n_candidates
                )
            ):
                is_self = (
                    self.ids[self.bounds[start:end]]
                    == nearest.query_ids[batch[over_limit], None]
                )
                thresholds[over_limit] = np.partition(
                    np.where(is_self, -np.inf, cosines[over_limit]), -nearest.k
                )[:, -nearest.k]
            pairs = np.array(
                np.divmod(
                    np.flatnonzero(cosines >= thresholds[:, None] - _COSINE_SLACK),
                    len(leaf),
                )
            )
            for rows, positions in np.array_split(
                pairs,
                pairs.shape[1] * leaf.shape[1] // _MAX_CELLS_PER_BATCH + 1,
                axis=1,
            ):
                query_vectors = nearest.vectors[batch[rows]]
                leaf_vectors = leaf[positions]
                scores = (query_vectors * leaf_vectors).sum(axis=1) / (
                    _norms(query_vectors) * _norms(leaf_vectors)
                )
                id_offsets = self.bounds[start + positions, None] + np.arange(
                    n_candidates
                )
                pair_index, duplicate_index = np.nonzero(
                    id_offsets < self.bounds[start + positions + 1, None]
                )
                nearest.offer(
                    batch[rows[pair_index]],
                    self.ids[id_offsets[pair_index, duplicate_index]],
                    scores[pair_index],
                )
