"""Join operators that scale to large tables and heavily skewed keys.

Spark's size estimates are based on compressed bytes and ignore ``explode``, so broadcast decisions here
never rely on them.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pitchside.functions.columns import unique_column_name
from pitchside.workspace import measure

BROADCAST_BYTES_CONF = "spark.pitchside.lookup.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 32
HOT_KEY_ROWS = 100_000

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, StructType, ArrayType)


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Use when both tables grow with the data and the join key is not skewed."""
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def _estimate_row_bytes(
    schema: StructType, get_field: Callable[[str], Column] = F.col
) -> Column:
    """Estimate a row's in-memory size in Spark: eight bytes per field plus any variable-width data."""
    variable_sizes = [
        _variable_width_bytes(get_field(field.name), field.dataType)
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return reduce(operator.add, variable_sizes, F.lit(8 * len(schema) + 8))


def _variable_width_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StructType():
            return _estimate_row_bytes(dtype, value.getField)
        case ArrayType(elementType=item_type):
            sizes = F.transform(
                value, lambda item: 8 + _variable_width_bytes(item, item_type)
            )
            return F.coalesce(
                F.aggregate(
                    sizes, F.lit(16).cast("bigint"), lambda total, size: total + size
                ),
                F.lit(0),
            )
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(0)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(conf_key).lower() == "true" for conf_key in conf_keys)


def skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle-join ``rows``, which may have hot keys, to a ``table`` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    no later step relies on their partitioning. Adding a hash of the key to the join keys ensures both, and makes
    the sort cheaper. If AQE skew handling is disabled, the key is salted instead.
    """
    left_salt, right_salt = F.lit(0), F.lit(0)
    if not _is_skew_join_enabled(rows.sparkSession):
        left_salt, right_salt = F.spark_partition_id() % NUM_SALTS, F.explode(
            F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
        )
    hash_col = unique_column_name(rows, "_hash")
    left, right = (
        side.withColumn(hash_col, salt).withColumn(
            hash_col, F.xxhash64(*on).bitwiseXOR(F.col(hash_col))
        )
        for side, salt in ((rows, left_salt), (table, right_salt))
    )
    return _restore_column_order(
        rows, sort_merge_join(left, right, [hash_col, *on], how).drop(hash_col)
    )


def _restore_column_order(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key and no map columns. Null keys never match.

    The table is materialized and its size measured first. A small table is broadcast, which avoids shuffling
    ``rows``; a larger one falls back to ``skew_join``.
    """
    materialized, metrics = measure(
        table, size=F.sum(_estimate_row_bytes(table.schema))
    )
    if (metrics["size"] or 0) > int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTES))
    ):
        return skew_join(rows, materialized, on, how)
    return _restore_column_order(
        rows, rows.join(F.broadcast(materialized), list(on), how)
    )


def join_bucketed(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left-join to a ``table`` that has one row per key and is bucketed by that key. Only ``rows`` are shuffled.

    Spark cannot split a skewed partition in a bucketed join, so the keys of ``rows`` are counted first. Keys with
    more than ``hot_rows`` rows, including null keys, are joined to their few table rows in a separate ``skew_join``.
    """
    key_hash = F.xxhash64(*on).alias("_digest")
    hot_keys, metrics = measure(
        rows.groupBy(key_hash).count().filter(F.col("count") > hot_rows),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return _restore_column_order(rows, sort_merge_join(rows, table, on, "left"))

    def join_hot_keys(side: DataFrame, how: str) -> DataFrame:
        return lookup(side.select("*", key_hash), hot_keys, ["_digest"], how).drop(
            "_digest"
        )

    hot_joined = skew_join(
        join_hot_keys(rows, "left_semi"), join_hot_keys(table, "left_semi"), on
    )
    return hot_joined.unionByName(
        sort_merge_join(join_hot_keys(rows, "left_anti"), table, on, "left")
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Return the ``rows`` whose integer ``id_col`` appears in ``ids``.

    Adjacent IDs are packed into 64-bit bitmaps, so ``lookup`` can broadcast up to 64 times as many.
    """
    word_index = F.shiftright(id_col, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_col, F.lit(64)).cast("int")
    )
    bitmaps = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = lookup(rows.select("*", word_index), bitmaps, ["_word"], "inner")
    return joined.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def resolve_parent(
    children: DataFrame, parents: DataFrame, on: Sequence[str], parent_id: str
) -> DataFrame:
    """Add the smallest matching ``parent_id`` to each child, or null if none matches. Never duplicates rows."""
    return lookup(
        children, parents.groupBy(*on).agg(F.min(parent_id).alias(parent_id)), on
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the child rows that have no matching parent."""
    return lookup(children, parents.select(*on).distinct(), on, "left_anti")


def relabel(
    df: DataFrame, labels: DataFrame, key: str, label_col: str, fallback_col: str
) -> DataFrame:
    """Add ``label_col`` with the smallest label in ``labels`` for each ``key``, defaulting to ``fallback_col``."""
    label_by_key = (
        labels.dropna(subset=[key, label_col])
        .groupBy(key)
        .agg(F.min(label_col).alias(label_col))
    )
    return lookup(df, label_by_key, [key]).withColumn(
        label_col, F.coalesce(label_col, fallback_col)
    )


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    even_if_older: bool = False,
    partition_id_col: str | None = None,
    n_partitions: int = 1,
) -> DataFrame:
    """Merge ``updates`` into ``existing``, returning one row per ``key`` with an ``action``: kept, replaced or inserted.

    The latest update replaces the entire existing row, unless that row's ``version`` is the same or newer. Replayed
    and stale updates therefore have no effect. With ``even_if_older``, the update always replaces the existing row.
    Both tables are shuffled once, after map-side aggregation to one row per key. Tables with few duplicates can
    instead be repartitioned directly into ``n_partitions`` by the ID in ``partition_id_col``, one of the key columns.
    """
    value_cols = [name for name in existing.columns if name not in key]
    combined = existing.withColumn("_stored", F.lit(True)).unionByName(
        updates.withColumn("_stored", F.lit(False))
    )
    combined = (
        combined.repartitionById(n_partitions, partition_id_col)
        if partition_id_col
        else combined
    )
    precedence = (
        F.struct(~F.col("_stored"), *version)
        if even_if_older
        else F.struct(*version, "_stored")
    )
    selected_row = F.max_by(F.struct("_stored", *value_cols), precedence).alias("row")
    merged = combined.groupBy(*key).agg(
        selected_row, F.bool_or("_stored").alias("_known")
    )
    action = (
        F.when(F.col("row._stored"), "kept")
        .when(F.col("_known"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(*key, action.alias("action"), "row.*").drop("_stored")


def expand_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Repeat each row once per season. Returns no rows if ``seasons`` is empty."""
    return df.withColumn("season", F.explode(F.lit(list(seasons)).cast("array<int>")))
