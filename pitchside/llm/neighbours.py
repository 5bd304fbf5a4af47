"""Nearest-neighbour search by cosine similarity, using a vantage-point tree per shard (``vantage_trees``).

Building the index shuffles the vectors once, into equally sized shards regardless of their distribution. Searching
never shuffles them again: queries are broadcast to all shards in blocks of bounded size, and each task returns only
its top-k neighbours. Within a task, the neighbours found in one tree are used to prune the search of the next.
"""

import io
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.llm.vantage_trees import NearestNeighbours, VantageTree
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.ordering import running_total
from pitchside.operators.reshape import union_all
from pitchside.workspace import measure, store

# Block results are merged hierarchically so that query plan size does not grow with the number of blocks.
_BLOCKS_PER_MERGE = 64

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_INDEX_SCHEMA = pa.schema(
    {"dimensions": pa.int32(), "n_vectors": pa.int64(), "tree": pa.binary()}
)


def _select_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector``, preserving single precision and dropping rows with nulls or an empty vector."""
    is_float32 = vectors.select(vector).schema[0].dataType.elementType == FloatType()
    vector_col = (
        F.col(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    return (
        vectors.select(F.col(vec_id).cast("bigint").alias("id"), vector_col)
        .dropna()
        .filter(F.size("vector") > 0)
    )


def _estimate_row_bytes(extra_values: int = 0) -> Column:
    return 8 * (F.size("vector").cast("bigint") + 1 + extra_values)


def _to_matrices(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix)`` for each vector length, skipping zero and non-finite vectors."""
    lengths = pc.list_value_length(rows["vector"])
    for length in pc.unique(lengths):
        group = rows.filter(pc.equal(lengths, length))
        matrix = pc.list_flatten(group["vector"]).to_numpy().reshape(len(group), -1)
        if (is_valid := np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)).any():
            yield group["id"].to_numpy()[is_valid], matrix[is_valid]


def build_index(
    vectors: DataFrame,
    *,
    leaf_size: int = 256,
    shard_bytes: int = 32 * 1024 * 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build a DataFrame of serialized trees over ``vectors``, which can be saved as Parquet and searched later.

    A row is skipped if its ID or vector is null, or if the vector is empty, zero, or has a null or non-finite
    component. Vectors of different lengths are indexed in separate trees. Duplicate rows count once. Empty input gives
    an empty index, and other columns are ignored. ``shard_bytes`` limits the vector data held by each task.
    """
    if leaf_size < 2:
        raise ValueError("A leaf needs room for two vectors.")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for ids, matrix in (
            _to_matrices(pa.Table.from_batches(batches)) if batches else ()
        ):
            np.savez(
                buffer := io.BytesIO(),
                **vars(VantageTree.build(ids, matrix, leaf_size)),
            )
            yield pa.record_batch(
                [[matrix.shape[1]], [len(ids)], [buffer.getvalue()]], _INDEX_SCHEMA
            )

    rows = _select_vectors(vectors, vec_id, vector)
    total_bytes = rows.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    n_shards = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        total_bytes // shard_bytes + 1,
    )
    return store(
        rows.repartition(n_shards).mapInArrow(
            build_trees, from_arrow_schema(_INDEX_SCHEMA)
        )
    )


def _split_query_blocks(
    queries: DataFrame, k: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield query blocks whose size, including their results, exceeds ``block_bytes`` by at most one query."""
    sized_queries, metrics = measure(
        queries.withColumn("size", _estimate_row_bytes(2 * k)), size=F.sum("size")
    )
    if (metrics["size"] or 0) <= block_bytes:
        yield sized_queries
        return
    with_offsets = store(
        running_total(sized_queries, [], ["id", "vector"], "size").repartitionByRange(
            "before"
        )
    )
    for start in range(0, metrics["size"], block_bytes):
        yield with_offsets.filter(
            F.col("before").between(start, start + block_bytes - 1)
        )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = candidates.withColumn("rank", F.dense_rank().over(score_window)).filter(
        F.col("rank") <= k
    )
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()


def _search_block(
    index: DataFrame, block: DataFrame, k: int, factor: float
) -> DataFrame:
    broadcast_queries = index.sparkSession.sparkContext.broadcast(
        list(_to_matrices(block.select("id", "vector").toArrow()))
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest_by_dim = {
            matrix.shape[1]: NearestNeighbours(ids, matrix, k)
            for ids, matrix in broadcast_queries.value
        }
        for batch in batches:
            for dimensions, serialized_tree in zip(
                batch["dimensions"].to_pylist(), batch["tree"]
            ):
                if dimensions in nearest_by_dim:
                    VantageTree(**np.load(io.BytesIO(serialized_tree.as_py()))).search(
                        nearest_by_dim[dimensions], factor
                    )
        for nearest in nearest_by_dim.values():
            filled = np.nonzero(nearest.scores > -np.inf)
            yield pa.record_batch(
                [
                    nearest.query_ids[filled[0]],
                    nearest.ids[filled],
                    nearest.scores[filled],
                ],
                _RESULT_SCHEMA,
            )

    results = store(
        _rank_top_k(
            index.mapInArrow(search_trees, from_arrow_schema(_RESULT_SCHEMA)), k
        )
    )
    broadcast_queries.destroy()
    return results


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    *,
    block_bytes: int = 16 * 1024 * 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest indexed vectors as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the cosine similarity of the original vectors in double precision, with ties broken by the smaller ID.
    A ``factor`` of 1 gives exact results. Larger values prune more aggressively and may return neighbours up to
    ``factor`` times as far away as the true ones; use ``compute_recall`` to measure the loss. ``block_bytes`` limits
    how much data is collected and broadcast at once, and the index is scanned once per block.

    Each query is compared with vectors of the same length, excluding those with its own ID. It gets fewer than ``k``
    rows only if there are not enough candidates. Queries that ``build_index`` would skip get no results, and queries
    with the same ID share one result set. Other columns are ignored.
    """
    if k < 1 or not 1 <= factor < np.inf:
        raise ValueError(
            "Need at least one neighbour, and a finite factor of at least 1."
        )
    blocks = _split_query_blocks(
        _select_vectors(queries, vec_id, vector), k, block_bytes
    )
    results = [_search_block(index, block, k, factor) for block in blocks]
    while len(results) > 1:
        results = [
            store(_rank_top_k(union_all(batch), k))
            for batch in batched(results, _BLOCKS_PER_MERGE)
        ]
    return results[0]


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty.

    A search with ``factor`` 1 can supply the exact neighbours.
    """
    join_keys = ["query_id", "vec_id"]
    joined = sort_merge_join(
        exact.select(*join_keys),
        retrieved.select(*join_keys, F.lit(1).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]
