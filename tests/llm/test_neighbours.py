"""Test nearest-neighbour search against a brute-force reference implementation."""

import math

import numpy as np
import pytest

from pitchside.llm import neighbours, queries, queries_sql
from pitchside.llm.vantage_trees import NearestNeighbours, VantageTree
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.llm.corpus import write_data_dir, create_test_df


def brute_force_knn(rows, query_rows, k):
    def get_valid_vectors(vector_rows):
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in vector_rows
            if vec_id is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        }

    def dot(left, right):
        return math.fsum(x * y for x, y in zip(left, right))

    scores_by_query = {}
    for query_id, query in get_valid_vectors(query_rows):
        scores_by_query.setdefault(query_id, set()).update(
            (
                -dot(query, vector)
                / math.sqrt(dot(query, query) * dot(vector, vector)),
                vec_id,
            )
            for vec_id, vector in get_valid_vectors(rows)
            if vec_id != query_id and len(vector) == len(query)
        )
    return [
        (query_id, rank, vec_id, -score)
        for query_id, candidates in scores_by_query.items()
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def make_clustered_vectors(n_vectors, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dimensions))
    return rng.choice(centres, n_vectors) + 0.3 * rng.normal(
        size=(n_vectors, dimensions)
    )


def make_edge_case_vectors():
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [None] + [1.0] * 5,
        [math.nan] * 6,
        [math.inf] + [1.0] * 5,
    ]
    return [
        *enumerate(invalid_vectors, 9000),
        (None, [1.0] * 6),
        *[(vec_id, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for vec_id in range(9100, 9400)],
        *[(9010, [2.0, 4.0, 6.0, 8.0, 10.0, 12.0])] * 9,
        *[(9011, [-9.0, 1.0, 0.0, 0.0, 0.0, step / 64]) for step in range(9)],
        (9020, [3.0, 4.0]),
        (9021, [-3.0, -4.0]),
        (9022, [1.0] * 5000),
    ]


@pytest.mark.parametrize(
    ("leaf_size", "shard_bytes", "block_bytes"), [(256, 2**25, 2**24), (2, 9000, 6000)]
)
def test_search_with_factor_one_is_exact(spark, leaf_size, shard_bytes, block_bytes):
    rows = [
        *enumerate(make_clustered_vectors(600, 6).tolist()),
        *make_edge_case_vectors(),
    ]
    query_rows = rows[:600:12] + [
        row for row in make_edge_case_vectors() if not 9103 < (row[0] or 0) < 9399
    ]
    index_df = neighbours.build_index(
        create_test_df(spark, rows, "embeddings"),
        leaf_size=leaf_size,
        shard_bytes=shard_bytes,
    )
    actual_df = neighbours.search(
        index_df,
        create_test_df(spark, query_rows, "embeddings"),
        5,
        block_bytes=block_bytes,
    )
    assert_same_rows(actual_df, brute_force_knn(rows, query_rows, 5), 1e-12)


def test_larger_factor_reduces_comparisons_within_approximation_bound():
    vectors = make_clustered_vectors(20_000, 12)
    results = {}
    tree = VantageTree.build(np.arange(len(vectors)), vectors, 32)
    for factor in (1, 2, 4):
        results[factor] = NearestNeighbours(np.arange(300), vectors[:300], 5)
        tree.search(results[factor], factor)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array_equal(
        results[1].ids, np.argsort(-unit_vectors[:300] @ unit_vectors.T)[:, 1:6]
    )
    assert (
        300 * 20_000 / 3
        > results[1].comparisons
        > results[2].comparisons
        > results[4].comparisons
    )
    for factor, nearest in results.items():
        assert (
            np.sqrt(1 - nearest.scores) <= factor * np.sqrt(1 - results[1].scores)
        ).all()
    assert (
        np.mean(
            [
                np.isin(exact, approx)
                for exact, approx in zip(results[1].ids, results[2].ids)
            ]
        )
        >= 0.9
    )


def test_search_handles_very_large_and_very_small_components(spark):
    vectors_df = create_test_df(
        spark, [(1, [3e300, 4e300]), (2, [4e-310, 3e-310])], "embeddings"
    )
    assert_same_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, 3),
        [(1, 1, 2, 0.96), (2, 1, 1, 0.96)],
    )


def test_searches_saved_index_and_computes_recall(spark, tmp_path):
    vectors_df = create_test_df(
        spark, enumerate(make_clustered_vectors(2000, 8).tolist()), "embeddings"
    )
    neighbours.build_index(vectors_df, leaf_size=4).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    query_df = vectors_df.filter("vec_id < 100")
    exact_df, approx_df = (
        neighbours.search(index_df, query_df, 5, factor) for factor in (1, 50)
    )
    hits = {row[::2] for row in collect_rows(exact_df)} & {
        row[::2] for row in collect_rows(approx_df)
    }
    assert (
        approx_df.count() == 500
        and neighbours.compute_recall(approx_df, exact_df) == len(hits) / 500 < 1
    )


def test_nearest_embeddings_meets_recall_target(spark, medium_data, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(medium_data, "embeddings")
    ]
    expected = {
        row[::2]: row[3]
        for row in brute_force_knn(rows, [row for row in rows if row[0] % 50 == 0], 5)
    }
    actual = {
        row[::2]: row[3]
        for row in collect_rows(queries.nearest_embeddings(spark, medium_data))
    }
    hits = [
        pair
        for pair in expected
        if actual.get(pair) == pytest.approx(expected[pair], abs=1e-14)
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert queries.nearest_embeddings(spark, write_data_dir(tmp_path)).isEmpty()


def test_nearest_embeddings_with_factor_one_matches_reference_sql(spark, medium_data):
    expected = run_sql(queries_sql.EXACT_NEAREST_EMBEDDINGS, medium_data)
    assert_same_table(
        queries.nearest_embeddings(spark, medium_data, factor=1), expected
    )
