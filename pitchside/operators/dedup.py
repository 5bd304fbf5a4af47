"""Deduplication and top-k selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import lookup
from pitchside.workspace import measure

# Number of salt buckets for the first-stage merge of a group that appears in every input partition.
MERGE_SALTS = 256
HOT_KEY_ROWS = 100


def _hash_prefixed_key(df: DataFrame, key: Sequence[str]) -> list[Column | str]:
    """Prefix ``key`` with its hash if its first column is a string.

    Spark's sort compares an eight-byte prefix first, and URLs all share the same prefix.
    """
    return (
        [F.xxhash64(*key).alias("_hash"), *key]
        if dict(df.dtypes)[key[0]] == "string"
        else list(key)
    )


def _first_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per ``key``, numbered in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most ``k`` rows per key.
    """
    window = Window.partitionBy(*_hash_prefixed_key(df, key)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def dedup_first(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each ``key``. Each task deduplicates its own rows before the shuffle."""
    return _first_k_per_key(df, key, order, 1, "_place").drop("_place")


def dedup_latest(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each ``key``, as ordered by ``version_cols``."""
    return dedup_first(df, key, [F.desc(name) for name in version_cols])


def dedup_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``dedup_latest`` only to keys with more than ``hot_key_rows`` rows, leaving the rest to a downstream step.

    This avoids sorting every row of each input partition, as nested rows expand to many times their stored size.
    """
    key_hash = F.xxhash64(*key).alias("_digest")
    hot_keys, metrics = measure(
        df.groupBy(key_hash).count().filter(F.col("count") > hot_key_rows),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return df

    def join_hot_keys(how: str) -> DataFrame:
        return lookup(df.select("*", key_hash), hot_keys, ["_digest"], how).drop(
            "_digest"
        )

    return dedup_latest(join_hot_keys("left_semi"), key, version_cols).unionByName(
        join_hot_keys("left_anti")
    )


def dedup_last(df: DataFrame, key: Sequence[str], position_col: str) -> DataFrame:
    """Return one row per ``key``, with the values of its last row and the ``position_col`` of its first."""
    value_cols = [name for name in df.columns if name not in (*key, position_col)]
    last_values = F.max_by(F.struct(*value_cols), position_col).alias("_last")
    merged = df.groupBy(*key).agg(F.min(position_col).alias(position_col), last_values)
    return merged.select(*key, position_col, "_last.*")


def latest_version_rows(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows that have the latest version of their ``key``, as ordered by ``version_cols``."""
    latest_versions = dedup_latest(
        df.select(*key, *version_cols).distinct(), key, version_cols
    )
    return lookup(df, latest_versions, [*key, *version_cols], "left_semi")


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group under a total ``order``, with their 1-based rank in ``rank_col``.

    A salted first stage reduces groups that appear in every input partition, so that no single task
    receives ``k`` rows from every other task.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % MERGE_SALTS)
    candidates = _first_k_per_key(salted, [*by, "_salt"], order, k, rank_col).drop(
        "_salt", rank_col
    )
    return _first_k_per_key(candidates, by, order, k, rank_col)
