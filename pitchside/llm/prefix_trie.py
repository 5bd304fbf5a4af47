"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by reusing them.

Texts are hashed to digests before any shuffle. Conversations are then range-partitioned by their digests, so each
shard holds a contiguous range of the trie, and a common prefix or a large group of duplicates spans as many shards as
it needs. Each shard builds its nodes independently (``trie_matrix``). Only nodes on the paths of a shard's first and
last conversation can be incomplete, and these boundary nodes are merged afterwards.

A long conversation is split into segments, one per matrix row. Each segment after the first is prefixed with a *stem*,
a digest of all preceding turns that represents the last node of the previous segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.llm.texts import word_count
from pitchside.llm.trie_matrix import SHARD_NODES_SCHEMA, build_shard_nodes
from pitchside.llm.turns import normalize_turns, turn_digest, with_segments
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.operators.reshape import union_all
from pitchside.workspace import materialize, store

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DESCENDANT_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest conversation ID with that prefix.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_words`` for the node's last turn, and the
    subtree totals ``n_leaves`` and ``saved_tokens``. ``endings`` lists the ``conv_ids`` that end at each node, in
    ascending order. Long lists are split across ``n_parts`` rows, ordered by ``part``.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_segment_rows(
    turns: DataFrame, conv_ids: DataFrame | None, width: int
) -> DataFrame:
    """Return the ``path`` and ``words`` of each ``segment``.

    A conversation's last segment always has fewer than ``width`` turns; an empty segment is appended if necessary.
    """
    hashed_turns = store(
        turns.withColumns({"digest": turn_digest(), "n": word_count("text")}).drop(
            "text"
        )
    )
    order_cols = ["turn", "role", "digest"]
    segmented = with_segments(hashed_turns, order_cols, width).withColumn(
        "one_turn", F.struct(*order_cols, "n")
    )
    if conv_ids is not None:
        segmented = union_all([segmented, conv_ids.withColumn("segment", F.lit(0))])
    agg_exprs = F.sort_array(F.collect_list("one_turn")).alias("turns"), F.max(
        "n_segments"
    ).alias("n_segments")
    segments = segmented.groupBy("conv_id", "segment").agg(*agg_exprs)

    is_full_last_segment = (F.size("turns") == width) & (
        F.col("segment") == F.col("n_segments") - 1
    )
    padded_segments = F.when(
        is_full_last_segment, F.array("turns", F.array())
    ).otherwise(F.array("turns"))
    return segments.select("*", F.posexplode(padded_segments)).select(
        "conv_id",
        (F.col("segment") + F.col("pos")).alias("segment"),
        F.aggregate(
            "col.digest", F.lit(b""), lambda path, digest: F.concat(path, digest)
        ).alias("path"),
        F.col("col.n").alias("words"),
    )


def _prepend_stem(rows: DataFrame, *prefix_hashes: Column) -> DataFrame:
    stem = F.unhex(F.md5(F.concat_ws(":", "segment", *prefix_hashes)))
    return rows.withColumns(
        {"path": F.concat(stem, "path"), "words": F.array_prepend("words", 0)}
    )


def _reconcile_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Correct the partial nodes on shard boundaries so that their totals can be summed across shards.

    A partial node that continues from an earlier shard was double-counted as a child, recorded no savings for its
    first conversation, and implies that the preceding partial node was not a leaf. These errors propagate to all of
    its ancestors, which are the other continuations in the same shard.
    """
    node_window = Window.partitionBy("boundary_path")
    is_continuation = F.col("was_leaf").isNotNull()
    annotated = boundary_nodes.withColumns(
        {
            "was_leaf": F.lag("is_leaf").over(node_window.orderBy("shard")),
            "smallest": F.min("conv_id").over(node_window),
            "n_parts": F.count_if(F.size("ending") > 0).over(node_window),
        }
    )
    subtree_window = Window.partitionBy("shard", is_continuation).orderBy(
        F.desc("depth")
    )
    errors = {
        "n_children": (F.count("*").over(subtree_window) > 1).cast("bigint"),
        "n_leaves": F.count_if("was_leaf").over(subtree_window),
        "saved_tokens": -F.sum("n_words").over(subtree_window),
    }
    return annotated.withColumns(
        {
            name: F.col(name) - error * is_continuation.cast("int")
            for name, error in errors.items()
        }
    )


def _build_trie(
    rows: DataFrame, n_rows: int, width: int, shard_rows: int
) -> PrefixTrie:
    """Build a trie from matrix rows. The result includes stem nodes, flagged by ``is_stem``."""

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from build_shard_nodes(
                pa.Table.from_batches(batches), width
            ).to_batches(shard_rows)

    n_shards = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // shard_rows + 1
    )
    sharded = rows.repartitionByRange(n_shards, "path", "conv_id").withColumn(
        "shard", F.spark_partition_id()
    )
    shard_nodes = store(
        sharded.mapInArrow(build_shard, from_arrow_schema(SHARD_NODES_SCHEMA))
    )
    interior_nodes = shard_nodes.filter(F.col("boundary_path").isNull())
    partial_nodes = materialize(
        _reconcile_boundary_nodes(shard_nodes.dropna(subset="boundary_path"))
    )

    parent_keys = (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias(
        "parent_conv_id"
    )
    parent_mapping = partial_nodes.select(
        "shard", *parent_keys, F.col("smallest").alias("parent")
    ).distinct()
    canonical_ids = F.min(F.struct("conv_id", "parent_conv_id", "shard")).alias("where")
    grouped = partial_nodes.groupBy("boundary_path", "depth", "n_words", "is_stem")
    merged_nodes = (
        grouped.agg(
            canonical_ids, *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
        )
        .select("*", "where.*")
        .drop("where")
    )
    nodes = lookup(
        union_all([interior_nodes, merged_nodes]),
        parent_mapping,
        ["shard", "depth", "parent_conv_id"],
    )
    parent_id = F.coalesce("parent", "parent_conv_id").alias("parent_conv_id")

    ending_parts = union_all(
        [
            interior_nodes.withColumn("n_parts", F.lit(1)),
            partial_nodes.withColumn("conv_id", F.col("smallest")),
        ]
    )
    endings = ending_parts.filter(F.size("ending") > 0).withColumnsRenamed(
        {"shard": "part", "ending": "conv_ids"}
    )
    return PrefixTrie(
        nodes.select(
            "conv_id", "depth", parent_id, *_TOTAL_COLUMNS, "n_words", "is_stem"
        ),
        endings.select("conv_id", "depth", "part", "n_parts", "conv_ids"),
    )


def _with_cumulative_sums(
    rows: DataFrame, terms: dict[str, Column], position: Column, chunk_rows: int
) -> DataFrame:
    """Add a cumulative sum of each term per conversation, ordered by ``position``, which must have no gaps.

    Each conversation is summed in chunks of ``chunk_rows``, so the conversation-wide window holds only one row per
    chunk.
    """
    chunk_keys = ["conv_id", "stretch"]
    rows = rows.withColumns(terms | {"stretch": F.floor(position / chunk_rows)})
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = rows.groupBy(*chunk_keys).agg(*[F.sum(name).alias(name) for name in terms])
    offsets = totals.select(
        *chunk_keys,
        *[
            F.sum(name).over(preceding_window).alias(f"earlier_{name}")
            for name in terms
        ],
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position)
    sums = {
        name: F.sum(name).over(chunk_window) + F.coalesce(f"earlier_{name}", F.lit(0))
        for name in terms
    }
    return (
        sort_merge_join(rows, offsets, chunk_keys)
        .withColumns(sums)
        .select(*rows.drop("stretch").columns)
    )


def _build_long_conversation_rows(
    rows: DataFrame, n_continuation_rows: int, width: int, shard_rows: int
) -> DataFrame:
    """Add stems and descendant totals to the segment rows of long conversations.

    Segments after the first form separate subtries. Each subtrie's totals are propagated upward only through its
    smallest conversation ID, so they are counted once.
    """
    segment_hashes = {
        f"history{seed}": F.xxhash64(F.lit(seed), "segment", "path").cast("decimal(28)")
        for seed in range(2)
    }
    with_hash_sums = _with_cumulative_sums(
        rows, segment_hashes, F.col("segment"), shard_rows
    )
    prefix_hashes = [
        F.when(F.col("segment") > 0, F.col(name) - term)
        for name, term in segment_hashes.items()
    ]
    with_stems = store(
        _prepend_stem(with_hash_sums, *prefix_hashes).drop(*segment_hashes)
    )

    stems = _build_trie(
        with_stems.filter(F.col("segment") > 0), n_continuation_rows, width, shard_rows
    ).nodes.filter("is_stem")
    subtrie_totals = stems.withColumn("segment", F.expr(f"depth div {width} - 1"))
    with_totals = store(
        sort_merge_join(with_stems, subtrie_totals, ["conv_id", "segment"], "left")
        .fillna({"n_leaves": 1})
        .fillna(0)
    )
    descendant_terms = {
        "leaves_below": F.col("n_leaves") - 1,
        "saved_below": F.col("saved_tokens"),
    }
    propagated = _with_cumulative_sums(
        with_totals, descendant_terms, -F.col("segment"), shard_rows
    )
    return store(
        propagated.withColumn("children_below", F.col("n_children")).select(
            *with_stems.columns
        )
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    width: int = 64,
    shard_rows: int = 50_000,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns. The root, at depth 0, is the empty prefix.

    Two turns are equal if they have the same role and text. A node's members are the conversations that start with
    its prefix, and it saves the word count of its last turn for every member after the first. ``width`` and
    ``shard_rows`` limit the size of the matrix held by each task, regardless of conversation length or frequency, and
    do not affect the result.

    Turns are ordered by turn number, nulls first, with ties broken by role and then by text digest. A duplicate row
    counts as an additional turn. A null role or text is treated as an empty string, and texts are not truncated. Rows
    with a null ``conv_id`` are skipped. IDs in ``conversations`` that have no turns end at the root. If there are no
    conversations, the trie has no nodes. Other columns are ignored.
    """
    conv_ids = None
    if conversations is not None:
        conv_ids = conversations.select(
            F.col(conv_id).cast("bigint").alias("conv_id")
        ).dropna()
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.count_if(F.col("segment") > 0).alias(
        "later"
    )
    segments = _build_segment_rows(
        normalize_turns(turns, conv_id, turn, role, text), conv_ids, width
    )
    rows = store(segments.observe(observation, *metrics)).withColumns(
        dict.fromkeys(_DESCENDANT_TOTAL_COLUMNS, F.lit(0).cast("bigint"))
    )

    is_long = (F.col("segment") > 0) | (F.size("words") == width)
    matrix = _prepend_stem(rows.filter(~is_long))
    if observation.get["later"]:
        matrix = matrix.unionByName(
            _build_long_conversation_rows(
                rows.filter(is_long), observation.get["later"], width, shard_rows
            )
        )
    trie = _build_trie(matrix, observation.get["rows"], width, shard_rows)
    return PrefixTrie(
        trie.nodes.filter(~F.col("is_stem") | (F.col("depth") == 0)).drop("is_stem"),
        trie.endings,
    )
