"""Build the trie for one shard of conversations from a sorted matrix of turn IDs.

Each row of the shard has a ``path`` of 16-byte turn digests, prefixed with a digest of all preceding turns. After
sorting, the rows of each node are contiguous. A node starts wherever a row differs from the previous row in that
column or any earlier one, so a single ``reduceat`` over the flattened matrix aggregates the nodes at all depths.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIGEST_BYTES = 16
_PADDING = 0

_COUNT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_words",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_FLAG_COLUMNS = ("is_stem", "is_leaf")
# A node can span shards only if it contains the shard's first or last row. Such nodes have a ``boundary_path``.
SHARD_NODES_SCHEMA = pa.schema(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(_FLAG_COLUMNS, pa.bool_())
    | {
        "shard": pa.int32(),
        "boundary_path": pa.binary(),
        "ending": pa.list_(pa.int64()),
    }
)


def _encode_turn_ids(paths: pa.ChunkedArray) -> np.ndarray:
    """Encode all digests as 1-based dense ranks, preserving byte order to match the range partitioning of shards."""
    data = b"".join(paths.to_pylist())
    digests = pa.Array.from_buffers(
        pa.binary(DIGEST_BYTES), len(data) // DIGEST_BYTES, [None, pa.py_buffer(data)]
    )
    return pc.rank(digests, tiebreaker="dense").to_numpy().astype(np.int32)


def _to_padded_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert flattened lists to a padded matrix, transposed so that each depth is contiguous."""
    matrix = np.full((len(lengths), lengths.max()), _PADDING, values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return np.ascontiguousarray(matrix.T)


def build_shard_nodes(shard: pa.Table, width: int) -> pa.Table:
    """Build the trie nodes for one shard, independently of all other shards.

    A row with ``width`` turns continues in the next ``segment``. The aggregates of that continuation are supplied in
    the row's ``children_below``, ``leaves_below`` and ``saved_below`` columns.
    """
    lengths = pc.list_value_length(shard["words"]).to_numpy()
    ids = _to_padded_matrix(_encode_turn_ids(shard["path"]), lengths)
    order = np.lexsort((shard["conv_id"].to_numpy(), *ids[::-1]))
    shard, ids, lengths = shard.take(order), ids.take(order, axis=1), lengths[order]
    word_counts = _to_padded_matrix(pc.list_flatten(shard["words"]).to_numpy(), lengths)
    row_values = {
        name: shard[name].to_numpy()
        for name in shard.column_names
        if name not in ("path", "words")
    }

    is_run_start = np.logical_or.accumulate(np.diff(ids, prepend=-1) != 0)
    run_starts = np.flatnonzero(is_run_start)
    is_node = ids.ravel()[run_starts] != _PADDING
    node_starts = run_starts[is_node]
    n_convs = np.diff(run_starts, append=ids.size)[is_node]
    column, first_row = np.divmod(node_starts, len(shard))

    def aggregate_by_node(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return reducer.reduceat(np.broadcast_to(values, ids.shape).ravel(), run_starts)[
            is_node
        ]

    def find_node_indices(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(node_starts, columns * len(shard) + rows, "right") - 1

    # Rows that end at a node sort first within it, so a node is a leaf if its last row ends there.
    rows = np.arange(len(shard))
    last_node = find_node_indices(lengths - 1, rows)
    is_leaf_end = first_row[last_node] + n_convs[last_node] == rows + 1
    child_counts = np.vstack(
        [(is_run_start & (ids != _PADDING))[1:], row_values["children_below"]]
    )
    saved_suffix_sums = np.cumsum((word_counts * ~is_run_start)[::-1], axis=0)[::-1]
    min_conv_ids = aggregate_by_node(row_values["conv_id"], np.minimum)

    terminal_rows = rows[lengths <= width]
    terminal_rows = terminal_rows[np.argsort(last_node[terminal_rows], kind="stable")]
    terminal_offsets = np.searchsorted(
        last_node[terminal_rows], np.arange(len(node_starts) + 1)
    )
    boundary_paths = [None] * len(node_starts)
    for node in np.flatnonzero((first_row == 0) | (first_row + n_convs == len(shard))):
        boundary_paths[node] = shard["path"][first_row[node]].as_py()[
            : DIGEST_BYTES * (column[node] + 1)
        ]
    nodes = {
        "conv_id": min_conv_ids,
        "depth": row_values["segment"][first_row] * width + column,
        "parent_conv_id": pa.array(
            min_conv_ids[find_node_indices(column - 1, first_row)], mask=column == 0
        ),
        "n_words": word_counts.ravel()[node_starts],
        "n_convs": n_convs,
        "n_children": aggregate_by_node(child_counts),
        "n_leaves": aggregate_by_node(is_leaf_end + row_values["leaves_below"]),
        "saved_tokens": aggregate_by_node(
            saved_suffix_sums + row_values["saved_below"]
        ),
        "is_stem": column == 0,
        "is_leaf": lengths[first_row + n_convs - 1] == column + 1,
        "shard": row_values["shard"][first_row],
        "boundary_path": boundary_paths,
        "ending": pa.ListArray.from_arrays(
            terminal_offsets, row_values["conv_id"][terminal_rows]
        ),
    }
    return pa.table(nodes, SHARD_NODES_SCHEMA)
