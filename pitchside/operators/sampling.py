"""Exact-size random sampling, based on a hash of each row's key and independent of row order and partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitchside.operators.dedup import top_k
from pitchside.operators.joins import sort_merge_join
from pitchside.workspace import materialize

SEED = 42

_BUCKET_BITS = 8
_MAX_SORTED_ROWS = 10_000


def random_key(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return a deterministic pseudo-random 64-bit hash of ``key_cols`` and ``seed``."""
    return F.xxhash64(F.lit(seed), *key_cols)


def derive_random_bits(keys: np.ndarray, stream_ids: np.ndarray) -> np.ndarray:
    """Derive 64 random bits for each ``random_key`` value and stream ID using SplitMix64. Runs on the executors."""
    bits = (
        keys.view(np.uint64) + (stream_ids.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _find_cutoff_row(
    df: DataFrame, order_cols: Sequence[str], fraction: Fraction
) -> Row | None:
    """Return the row at rank ``ceil(fraction * row count)``. ``order_cols`` must start with a uniform hash.

    Uses radix selection: counting rows by the leading bits of the hash identifies the bucket that contains
    the cutoff row. This is repeated on the next bits until the bucket is small enough to sort.
    """
    rank = None
    for shift in range(64 - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright(order_cols[0], shift)
        if not (bucket_sizes := sorted(df.groupBy(bucket).count().collect())):
            return None
        rank = rank or math.ceil(fraction * sum(size for _, size in bucket_sizes))
        for bucket_id, size in bucket_sizes:
            if rank <= size:
                df = df.filter(bucket == bucket_id)
                break
            rank -= size
        if size <= _MAX_SORTED_ROWS:
            break
    return (
        df.orderBy(*order_cols).limit(rank).agg(F.max(F.struct(*order_cols))).first()[0]
    )


def train_test_split(
    df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``test_fraction`` of the rows (rounded up), otherwise ``train``.

    ``key_cols`` must uniquely identify a row. The rows are materialized without a shuffle, so fitting and scoring
    do not re-read the source.
    """
    hashed_df = materialize(df).withColumn("_draw", random_key(key_cols, seed))
    order_cols = ["_draw", *key_cols]
    cutoff = _find_cutoff_row(
        hashed_df.select(*order_cols), order_cols, Fraction(str(test_fraction))
    )
    bound = [
        F.lit(cutoff and cutoff[name]).cast(hashed_df.schema[name].dataType).alias(name)
        for name in order_cols
    ]
    split = F.when(F.struct(*order_cols) <= F.struct(*bound), "test").otherwise("train")
    return hashed_df.withColumn("split", split).drop("_draw")


def sample_per_group(
    df: DataFrame,
    by: Sequence[str],
    key_cols: Sequence[str],
    size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``size`` rows from each group with non-null keys. ``weight`` is group size over sample size."""
    sampled_df = top_k(
        df.withColumn("_draw", random_key(key_cols, seed)),
        by,
        ["_draw", *key_cols],
        size,
        "_place",
    )
    weights_df = df.groupBy(*by).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sort_merge_join(sampled_df, weights_df, by).select(*df.columns, "weight")
