"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Each hash table buckets fingerprints by the bits selected by one mask. The masks are the codewords of a Hadamard code,
so for any ``radius`` bits at least one mask excludes them all. Two fingerprints within that Hamming distance therefore
always share a bucket, and there are no false negatives. Exact duplicates share a fingerprint and are searched once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.arrays import numeric_array_literal
from pitchside.functions.columns import ColumnOrName
from pitchside.llm.components import connected_components
from pitchside.llm.rows import row_key, drop_rows_by_key
from pitchside.llm.texts import slices_by_size, utf8_bytes
from pitchside.operators.joins import sort_merge_join, lookup, skew_join
from pitchside.operators.reshape import union_all
from pitchside.workspace import materialize, store

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 6
_BATCH_SIZE = 100_000
# Spark integers are signed, so the most significant bit has a negative value.
_BIT_VALUES = (
    *[2**bit for bit in range(FINGERPRINT_BITS - 1)],
    -(2 ** (FINGERPRINT_BITS - 1)),
)


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased, the words of a shingle are joined by spaces, and repeated shingles all count. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null text and text with no words hash to 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(utf8_bytes(text))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` other bits are all excluded by at least one mask.

    Each free bit is assigned a binary vector of length ``radius + 1``, and the mask for a vector ``v`` selects the
    bits whose vectors are not orthogonal to it. ``radius`` vectors cannot span that space, so some ``v`` is orthogonal
    to all of them. Unit vectors are assigned first so that no mask is empty.
    """
    vectors = sorted(
        range(1, 2 ** (radius + 1)), key=lambda vector: vector.bit_count() > 1
    )
    bit_vectors = list(
        zip([bit for bit in _BIT_VALUES if not base_mask & bit], cycle(vectors))
    )
    return [
        base_mask + sum(bit for bit, u in bit_vectors if (u & v).bit_count() % 2)
        for v in vectors
    ]


def _build_candidate_buckets(
    members: DataFrame, masks: list[int], radius: int, max_bucket: int
) -> DataFrame:
    """Group ``members`` into candidate buckets of 2 to ``max_bucket`` fingerprints.

    Any two members that have the same mask and are within ``radius`` share a bucket. Oversized buckets are split
    recursively with covering masks over the bits in which their members can still differ. Each level halves those
    bits and loses no matching pair.
    """
    refined_masks = [covering_masks(radius, mask) for mask in masks]
    mask_map = F.map_from_arrays(
        numeric_array_literal(masks, "bigint"),
        numeric_array_literal(refined_masks, "array<bigint>"),
    )
    entries = members.select(
        "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
    )
    entries = entries.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    keys = ["mask", "bits"]

    oversized = materialize(
        entries.groupBy(*keys).count().filter(F.col("count") > max_bucket).drop("count")
    )
    oversized_masks = oversized.agg(F.collect_set("mask")).first()[0]
    within_limit = (
        lookup(entries, oversized, keys, "left_anti") if oversized_masks else entries
    )
    buckets = (
        within_limit.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    )
    buckets = buckets.filter(F.size("fingerprints") > 1).select(
        F.sort_array("fingerprints").alias("fingerprints")
    )
    if oversized_masks:
        return buckets.union(
            _build_candidate_buckets(
                lookup(entries, oversized, keys, "left_semi"),
                oversized_masks,
                radius,
                max_bucket,
            )
        )
    return buckets


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(ancestors := parent[roots], roots):
        roots = ancestors
    parent[nodes] = roots
    return roots


def _cluster_within_buckets(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Run union-find within each of the concatenated buckets and map each fingerprint to the first in its component."""
    indices = np.arange(len(fingerprints))
    parent = indices.copy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    left = indices
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        src = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= radius
        ]
        dst = src + offset
        while len(src):
            src = _find_roots(parent, src)
            dst = _find_roots(parent, dst)
            src, dst = src[src != dst], dst[src != dst]
            parent[np.maximum(src, dst)] = np.minimum(src, dst)
    return fingerprints[_find_roots(parent, indices)]


def _emit_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["fingerprints"].value_lengths().to_numpy()
        for row_slice in slices_by_size(sizes, _BATCH_SIZE):
            members = batch["fingerprints"][row_slice].flatten().to_numpy()
            roots = _cluster_within_buckets(members, sizes[row_slice], radius)
            yield pa.record_batch(
                {"one": members[members != roots], "other": roots[members != roots]}
            )


def fingerprint_components(
    fingerprints: DataFrame, radius: int = 4, max_bucket: int = 8192
) -> DataFrame:
    """Return the ``connected_components`` of distinct ``fingerprint`` values linked at Hamming distance <= ``radius``.

    Each bucket emits a spanning forest rather than all pairs, so it has fewer edges than members. ``max_bucket``
    bounds the work per task and does not affect the result.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}, since each bit of it doubles the tables."
        )
    members = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    buckets = _build_candidate_buckets(members, [0], radius, max(max_bucket, 2**radius))
    return connected_components(
        buckets.mapInArrow(
            partial(_emit_spanning_edges, radius=radius), "one long, other long"
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, doc_id: str, text: str
) -> DataFrame:
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    hashed_docs = store(
        docs.select(
            row_key(doc_id, text).alias("key"), F.col(doc_id).alias("id"), fingerprint
        )
    )
    min_ids = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots = fingerprint_components(min_ids, radius).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = sort_merge_join(min_ids, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = skew_join(
        nodes,
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return skew_join(hashed_docs, components.drop("first_id"), ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. Null ids are ignored when choosing the smallest, so ``component_id`` is null only if every id in
    the group is null. Empty input gives empty output, and other columns are not read.
    """
    groups = _assign_components(docs, shingle_words, radius, doc_id, text)
    return groups.select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``: the smallest by id.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    groups = store(_assign_components(docs, shingle_words, radius, doc_id, text))
    is_min_id = F.col("id").eqNullSafe(F.col("component_id"))
    survivors = (
        groups.filter(is_min_id)
        .groupBy("root")
        .agg(F.min("key").alias("winner"), F.count("*").alias("rivals"))
    )
    ties = skew_join(
        groups.filter(is_min_id),
        survivors.filter(F.col("rivals") > 1),
        ["root"],
        "inner",
    )
    duplicates = union_all([groups.filter(~is_min_id), ties])
    drop_keys = duplicates.select(
        "key", F.col("key").eqNullSafe(F.col("winner")).alias("stays")
    ).distinct()
    return drop_rows_by_key(docs, row_key(doc_id, text), drop_keys)
