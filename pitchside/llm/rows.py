"""Helpers for computing results on a narrow projection of the documents and joining them back by row key.

An operator selects only the columns it needs, so other input columns cannot collide with its internal ones. They pass
through unchanged, except that a result column overwrites an input column of the same name.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import unique_column_name
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.workspace import measure


def row_key(*columns: str) -> Column:
    """Return a 16-byte hash key of ``columns`` that identifies a row even if its id is null or duplicated.

    The key is deterministic, so it is stable across scans and task retries. Identical texts with different ids get
    different keys, so a large group of duplicates does not become a hot key.
    """
    return F.unhex(F.md5(F.concat_ws(":", *[F.xxhash64(name) for name in columns])))


def join_row_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    sparse: bool = False,
) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``key`` and add the columns built by ``derive_columns``.

    ``results`` must have at most one row per key. ``derive_columns`` receives its non-key columns as a struct, which
    is null for unmatched rows. As in ``skew_join``, adding a hash to the join keys lets Spark split the skewed
    partition of a heavily duplicated row. Set ``sparse`` if most rows have no result: the join then uses ``lookup``,
    which avoids shuffling the text as long as ``results`` is small.
    """
    key_col, hash_col, result_col = (
        unique_column_name(docs, name) for name in ("key", "hash", "finding")
    )
    values = F.struct(*[name for name in results.columns if name != "key"])
    sides = docs.withColumn(key_col, key), results.select(
        F.col("key").alias(key_col), values.alias(result_col)
    )
    left, right = (side.withColumn(hash_col, F.xxhash64(key_col)) for side in sides)
    joined = (
        lookup(*sides, [key_col])
        if sparse
        else sort_merge_join(left, right, [hash_col, key_col], "left")
    )
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key_col, hash_col, result_col
    )


def drop_rows_by_key(docs: DataFrame, key: Column, drop_keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` is in ``drop_keys``, but retain one row for each key where ``stays`` is true.

    As long as ``lookup`` can broadcast ``drop_keys``, only the rows of keys flagged ``stays`` are shuffled.
    """
    drop_keys, metrics = measure(drop_keys, staying=F.count_if("stays"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    retained = lookup(keyed, drop_keys.select("key"), ["key"], "left_anti")
    if metrics["staying"]:
        duplicates = lookup(
            keyed, drop_keys.filter("stays").select("key"), ["key"], "left_semi"
        )
        retained = retained.unionByName(duplicates.dropDuplicates(["key"]))
    return retained.select("row.*")


def replicate_rows(
    docs: DataFrame, key: Column, counts: DataFrame, index_col: str
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and emit each row ``counts.copies`` times, numbered from 0 in ``index_col``."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copies_df = counts.filter(F.col("copies") > 0).select(
        F.col("key").alias(key_col), F.col("copies").alias(copies_col)
    )
    joined = sort_merge_join(
        docs.withColumn(key_col, key).dropDuplicates([key_col]), copies_df, key_col
    )
    return joined.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    ).drop(key_col, copies_col)
