"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

1. Split the corpus into size-bounded shards, co-locating similar texts so that most duplicates share a shard.
2. Build a suffix array and an LCP array for each shard to find the repeats within it.
3. Merge the suffix arrays by binary search to find the repeats across shards.

Merging every pair of shards would be quadratic. Since equal windows have equal anchors (minimizer hashes), each suffix
array is partitioned by anchor into sorted runs, and only runs with the same anchor are merged. An anchor that occurs in
only one shard needs no merge. Anchors only select which windows are compared; equality is decided on the bytes.

A short passage that appears in many contexts causes skew: one anchor gets many runs. These runs are split in two, into
windows that extend mostly to the left of the anchor and windows that extend mostly to the right. The windows in each
half share a longer substring, which becomes their new anchor. Splitting stops once that substring extends beyond the
passage, so windows stay grouped in runs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.functions.columns import let
from pitchside.llm.rows import join_row_results, row_key
from pitchside.llm.suffix_arrays import (
    MAX_BYTES,
    Text,
    anchor_length,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from pitchside.llm.texts import slices_by_size, utf8_bytes
from pitchside.operators.joins import lookup, skew_join
from pitchside.operators.reshape import rebalance_by_key, union_all
from pitchside.workspace import (
    measure,
    eager_shuffle_cleanup,
    split_only_skewed_partitions,
    store,
    store_bucketed,
    with_setting,
)

# A run's sort order is encoded as one byte per window, which limits the run length.
_MAX_RUN = 256
_MINHASH_SHINGLE_BYTES = 16
_MERGE_BATCH_BYTES = 1024 * 1024
_ANCHORS_PER_TASK = 1_000_000
# Use more buckets than writer tasks so that few buckets receive shards from multiple tasks.
_BUCKETS_PER_TASK, _MAX_BUCKETS = 2, 100_000
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_SHARD_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.binary()),
        "starts": pa.list_(pa.int64()),
        "pieces": pa.list_(pa.binary()),
        "anchors": pa.list_(pa.int64()),
    }
)
# Each row covers bytes ``start`` to ``end`` of document ``key``: a repeat or, if ``anchor`` is set, an unmerged run.
# ``lead`` is the minimizer's offset in the run's first window; the offset decreases by one in each subsequent window.
_INDEX_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int64(),
        "data": pa.binary(),
        "order": pa.binary(),
        "lead": pa.int64(),
    }
)
_RUN_REPEATS_SCHEMA = pa.schema(
    {"run": pa.binary(), "first": pa.int64(), "last": pa.int64()}
)


def _consecutive_ranges(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each range of consecutive ``positions`` with equal ``labels``."""
    is_range_start = np.diff(positions, prepend=-2) != 1
    for label in labels:
        is_range_start[1:] |= label[1:] != label[:-1]
    return positions[is_range_start], positions[np.roll(is_range_start, -1)]


def _split_into_chunks(
    docs: DataFrame, window: int, shard_bytes: int, doc_id: str, text: str
) -> DataFrame:
    """Split texts into chunks of at most ``shard_bytes``, overlapping so that each window is in exactly one chunk."""
    texts = docs.select(
        row_key(doc_id, text).alias("key"), utf8_bytes(text).alias("data")
    )
    starts = F.sequence(
        F.lit(0), F.length("data") - window, F.lit(shard_bytes - window + 1)
    )
    exploded = texts.filter(F.length("data") >= window).withColumn(
        "start", F.explode(starts)
    )
    return exploded.withColumn(
        "data", F.substring("data", F.col("start") + 1, shard_bytes)
    )


def _minhash_key(data: Column, window: int) -> Column:
    """Compute a MinHash over byte shingles. Exact duplicates always share it, and near-duplicates usually do."""

    @F.arrow_udf("bigint")
    def compute_minhash(pieces: pa.Array) -> pa.Array:
        length = min(_MINHASH_SHINGLE_BYTES, window)
        return pa.array(
            [Text(piece.as_py(), length).gram_hashes(length).min() for piece in pieces],
            pa.int64(),
        )

    return compute_minhash(data)


def _pack_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch["size"].to_numpy(), shard_bytes):
            keys, starts, pieces = (
                batch[name][rows].to_pylist() for name in ("key", "start", "data")
            )
            anchors, _ = Text(b"".join(pieces), window).anchors()
            anchors = anchors[_valid_window_mask(pieces, window)[: len(anchors)]]
            distinct_anchors = np.unique(
                anchors[np.append(True, anchors[1:] != anchors[:-1])]
            )
            yield pa.record_batch(
                [[keys], [starts], [pieces], [distinct_anchors]], schema=_SHARD_SCHEMA
            )


def _valid_window_mask(pieces: list[bytes], window: int) -> np.ndarray:
    """Return a mask of the shard positions whose window does not cross a chunk boundary."""
    lengths = [
        length for piece in pieces for length in (len(piece) - window + 1, window - 1)
    ]
    return np.repeat([True, False] * len(pieces), lengths)


def _shard_partition_id() -> Column:
    """Extract the partition ID, which ``monotonically_increasing_id`` stores above the lowest 33 bits."""
    return F.shiftright("shard", 33)


def _find_shared_anchors(shards: DataFrame) -> DataFrame:
    """For each ``shard``, collect the anchors that also occur in another shard as ``shared``."""
    shard_anchors = shards.select("shard", F.explode("anchors").alias("anchor"))
    shared_anchors = (
        shard_anchors.groupBy("anchor").count().filter(F.col("count") > 1).drop("count")
    )
    matched = skew_join(shard_anchors, shared_anchors, ["anchor"], "left_semi")
    return matched.groupBy("shard").agg(F.collect_list("anchor").alias("shared"))


def _index_shard(
    keys: list[bytes],
    starts: list[int],
    pieces: list[bytes],
    shared: list[int] | None,
    window: int,
) -> list[dict]:
    """Return the repeats within one shard, plus its suffix array runs for the ``shared`` anchors."""
    data = b"".join(pieces)
    text = Text(data, window)
    piece_starts = np.cumsum([0, *map(len, pieces)])
    suffix_array = build_suffix_array(text)
    window_ids = np.cumsum(build_lcp_array(text, suffix_array) < window)
    valid_ranks = np.flatnonzero(_valid_window_mask(pieces, window)[suffix_array])
    suffix_array = suffix_array[valid_ranks]
    is_first = np.diff(window_ids[valid_ranks], prepend=-1) > 0

    def to_document_spans(firsts: np.ndarray, lasts: np.ndarray) -> list[dict]:
        piece_indices = np.searchsorted(piece_starts, firsts, "right") - 1
        shift = np.array(starts)[piece_indices] - piece_starts[piece_indices]
        spans = zip(
            piece_indices.tolist(),
            (firsts + shift).tolist(),
            (lasts + shift + window).tolist(),
        )
        return [
            {"key": keys[index], "start": start, "end": end}
            for index, start, end in spans
        ]

    repeats = to_document_spans(
        *_consecutive_ranges(np.sort(suffix_array[~(is_first & np.roll(is_first, -1))]))
    )
    if not shared:
        return repeats

    # Only the first occurrence of each window is merged; the others are already known to be repeats.
    (anchors, anchor_positions), rank = text.anchors(), np.full(text.size, -1)
    rank[suffix_array[is_first]] = np.flatnonzero(is_first)
    boundaries = np.flatnonzero(
        np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    )
    is_shared = np.repeat(
        np.isin(anchors[boundaries], shared), np.diff(boundaries, append=len(anchors))
    )
    candidates = np.flatnonzero(is_shared & (rank[: len(anchors)] >= 0))
    boundary_offsets = (
        candidates - boundaries[np.searchsorted(boundaries, candidates, "right") - 1]
    )
    firsts, lasts = _consecutive_ranges(
        candidates, anchor_positions[candidates], boundary_offsets // _MAX_RUN
    )
    runs = to_document_spans(firsts, lasts)
    for run, first, last in zip(runs, firsts.tolist(), lasts.tolist()):
        run_order = rank[first : last + 1].argsort().astype(np.uint8).tobytes()
        run.update(data=data[first : last + window], order=run_order)
        run.update(anchor=anchors[first], lead=anchor_positions[first] - first)
    return repeats + runs


def _index_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield pa.RecordBatch.from_pylist(
                _index_shard(**shard, window=window), schema=_INDEX_RESULT_SCHEMA
            )


def _index_all_shards(packed_shards: DataFrame, window: int) -> DataFrame:
    """Index all shards. They are bucketed by the task that packed them, so the join shuffles only the anchor lists."""
    spark = packed_shards.sparkSession
    n_buckets = min(
        _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BUCKETS,
    )
    with_ids = packed_shards.withColumn(
        "shard", F.monotonically_increasing_id()
    ).withColumn("task", _shard_partition_id())
    with split_only_skewed_partitions(spark):
        shards = store_bucketed(with_ids, "task", n_buckets)
    shared = store(
        _find_shared_anchors(shards).withColumn("task", _shard_partition_id())
    )
    with with_setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        joined = shards.join(
            shared.hint("shuffle_hash"), ["task", "shard"], "left"
        ).drop("task", "shard", "anchors")
        return store(
            joined.mapInArrow(
                partial(_index_shards, window=window),
                from_arrow_schema(_INDEX_RESULT_SCHEMA),
            )
        )


def _split_run(run: dict, window: int, n_parts: int) -> Iterator[dict]:
    """Split a run by bucketing the minimizer's offset within each window into ``n_parts`` equal ranges."""
    n_offsets = window - anchor_length(window) + 1
    lead = run["lead"]
    n_windows = len(run["order"])
    for part in {
        offset * n_parts // n_offsets for offset in (lead, lead - n_windows + 1)
    }:
        offset_start, offset_end = (
            -(-bound * n_offsets // n_parts) for bound in (part, part + 1)
        )
        first, last = max(0, lead - offset_end + 1), min(
            n_windows - 1, lead - offset_start
        )
        common_substring = run["data"][
            lead - offset_start : lead - offset_end + 1 + window
        ]
        yield run | {
            "start": run["start"] + first,
            "anchor": xxhash.xxh64_intdigest(common_substring, n_parts + part) - 2**63,
            "data": run["data"][first : last + window],
            "order": bytes(
                position - first
                for position in run["order"]
                if first <= position <= last
            ),
            "lead": lead - first,
        }


def _split_runs(
    batches: Iterator[pa.RecordBatch], window: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sub_runs = [
            sub_run
            for run in batch.to_pylist()
            for sub_run in _split_run(run, window, n_parts)
        ]
        yield pa.RecordBatch.from_pylist(sub_runs, _INDEX_RESULT_SCHEMA)


def _split_crowded(runs: DataFrame, window: int, max_runs: int) -> DataFrame:
    """Repeatedly split the runs of skewed anchors, i.e. those with more than ``max_runs`` distinct runs.

    In the worst case, splitting ends when each run is a single window that is its own anchor, since all runs of such
    an anchor are equal.
    """
    balanced_runs = []
    for level in range(1, window.bit_length() + 1):
        run_counts = (
            runs.select("anchor", F.xxhash64("data"))
            .distinct()
            .groupBy("anchor")
            .count()
        )
        skewed, metrics = measure(
            run_counts.filter(F.col("count") > max_runs).select("anchor"),
            anchors=F.count("*"),
        )
        if not metrics["anchors"]:
            break
        skewed = skewed.coalesce(metrics["anchors"] // _ANCHORS_PER_TASK + 1)
        balanced_runs.append(lookup(runs, skewed, ["anchor"], "left_anti"))
        split = partial(_split_runs, window=window, n_parts=2**level)
        runs = store(
            lookup(runs, skewed, ["anchor"], "left_semi").mapInArrow(
                split, from_arrow_schema(_INDEX_RESULT_SCHEMA)
            )
        )
    return union_all([*balanced_runs, runs])


def _merge_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(batch["size"].to_numpy(), _MERGE_BATCH_BYTES):
            group_sizes = batch["runs"][rows].value_lengths().to_numpy()
            runs = batch["runs"][rows].flatten()
            data = runs.field("data").to_pylist()
            orders = runs.field("order").to_pylist()
            run_starts = np.cumsum([0, *map(len, data)])
            window_run_ids = np.repeat(np.arange(len(runs)), list(map(len, orders)))
            windows = run_starts[window_run_ids] + np.frombuffer(
                b"".join(orders), np.uint8
            )
            group = np.repeat(np.arange(len(group_sizes)), group_sizes)[window_run_ids]
            run_in_group = (
                window_run_ids - (np.cumsum(group_sizes) - group_sizes)[group]
            )

            is_repeated = merge_runs(
                Text(b"".join(data), window), windows, group, run_in_group
            )
            firsts, lasts = _consecutive_ranges(np.flatnonzero(is_repeated))
            run = np.searchsorted(run_starts, firsts, "right") - 1
            columns = [
                runs.field("run").take(run),
                firsts - run_starts[run],
                lasts - run_starts[run],
            ]
            yield pa.record_batch(columns, schema=_RUN_REPEATS_SCHEMA)


def _find_cross_shard_repeats(runs: DataFrame, window: int, max_runs: int) -> DataFrame:
    """Merge the runs of each anchor. Runs are deduplicated first, so a passage found in every shard is sent once."""
    hashed_runs = _split_crowded(runs, window, max_runs).withColumn(
        "run", F.unhex(F.sha2("data", 256))
    )
    distinct_runs = store(hashed_runs.groupBy("run", "anchor", "data", "order").count())
    duplicate_runs = distinct_runs.filter(F.col("count") > 1)
    full_repeats = duplicate_runs.select(
        "run", F.lit(0).alias("first"), (F.length("order") - 1).alias("last")
    )

    run_list = F.collect_list(F.struct("run", "data", "order")).alias("runs")
    groups = (
        distinct_runs.groupBy("anchor")
        .agg(run_list, F.sum(F.length("data")).alias("size"))
        .filter(F.size("runs") > 1)
    )
    merged = groups.mapInArrow(
        partial(_merge_groups, window=window), from_arrow_schema(_RUN_REPEATS_SCHEMA)
    )

    # A run has at most 128 repeated ranges, which bounds the fan-out of this join.
    joined = skew_join(
        hashed_runs.select("key", "start", "run"),
        merged.unionByName(full_repeats),
        ["run"],
        "inner",
    )
    start = F.col("start")
    return joined.select(
        "key",
        (start + F.col("first")).alias("start"),
        (start + F.col("last") + window).alias("end"),
    )


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping spans per ``key``. With starts and ends sorted, a gap is an end before the next start."""
    sorted_bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    grouped = repeats.distinct().groupBy("key").agg(*sorted_bounds)
    span_starts = F.filter(
        "starts", lambda start, i: F.nvl(F.get("ends", i - 1) < start, F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.nvl(end < F.get("starts", i + 1), F.lit(True))
    )
    return grouped.select(
        "key",
        F.arrays_zip(span_starts.alias("start"), span_ends.alias("end")).alias("spans"),
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int,
    shard_bytes: int,
    max_runs: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``key`` and maximal repeated ``spans`` of each document that contains repeated bytes."""
    if not 2 <= window <= shard_bytes <= MAX_BYTES // 2:
        raise ValueError(f"Need 2 <= window <= shard_bytes <= {MAX_BYTES // 2}.")
    with eager_shuffle_cleanup(docs.sparkSession):
        pieces = _split_into_chunks(docs, window, shard_bytes, doc_id, text).withColumn(
            "family", _minhash_key(F.col("data"), window)
        )
        rebalanced = rebalance_by_key(pieces, "family", "key").select(
            "key", "start", "data", F.length("data").alias("size")
        )
        pack = partial(_pack_shards, window=window, shard_bytes=shard_bytes)
        index_results = _index_all_shards(
            rebalanced.mapInArrow(pack, from_arrow_schema(_SHARD_SCHEMA)), window
        )

        within_shard = index_results.filter(F.col("anchor").isNull()).select(
            "key", "start", "end"
        )
        cross_shard = _find_cross_shard_repeats(
            index_results.filter(F.col("anchor").isNotNull()), window, max_runs
        )
        return store(_merge_overlapping_spans(within_shard.unionByName(cross_shard)))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.array_join(
        F.zip_with(
            F.array_prepend(spans.end, 0),
            F.array_append(spans.start, F.length(data)),
            slice_bytes,
        ),
        "",
    )


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    *,
    shard_bytes: int = 128 * 1024,
    max_runs: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated substrings, adding ``removed_spans``, ``kept_bytes`` and ``kept_text`` to ``docs``.

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``window`` bytes that also occurs at
    another position, in the same or a different document. All occurrences are removed, including overlapping ones, and
    matches never cross document boundaries. Spans are maximal, with ``start`` and exclusive ``end`` byte offsets. A
    span may split a multi-byte character, whose remaining bytes become U+FFFD in ``kept_text``. ``shard_bytes`` and
    ``max_runs`` bound the memory per task and do not affect the result.

    Texts are searched in full, regardless of length. Null texts are treated as empty, and nothing is removed from
    texts shorter than ``window``. Duplicate rows count as repeats of each other. Every row is returned regardless of
    its ID, and empty input gives empty output. Other columns pass through unless they share a name with one of the
    three output columns.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result.spans, F.array())
        remaining = let(utf8_bytes(text), lambda data: _remove_spans(data, spans))
        return {
            "removed_spans": spans,
            "kept_bytes": remaining.cast("binary"),
            "kept_text": F.make_valid_utf8(remaining),
        }

    spans = find_repeated_spans(docs, window, shard_bytes, max_runs, doc_id, text)
    return join_row_results(
        docs, row_key(doc_id, text), spans, build_output_columns, sparse=True
    )
