"""Reshape DataFrames between nested and flat schemas, and between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import alias_columns


def explode_with_position(
    df: DataFrame, array_col: Column | str, pos: str, item_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its zero-based position.

    For a plain ``posexplode``, Spark infers a non-empty filter, which evaluates a computed array
    up to three times. ``posexplode_outer`` avoids that filter.
    """
    return df.select("*", F.posexplode_outer(array_col).alias(pos, item_col)).filter(
        F.col(pos).isNotNull()
    )


def flatten(
    df: DataFrame, array_col: str, fields: Sequence[str] | None = None, pos: str = "pos"
) -> DataFrame:
    """Explode an array of structs into one row per struct, with the parent columns, its position and its fields.

    A null struct produces null fields, and a field replaces any parent column of the same name.
    Passing ``fields`` lets a Parquet scan prune the others.
    """
    items = F.col(array_col)
    if fields is None:
        fields = df.schema[array_col].dataType.elementType.names
    else:
        items = F.arrays_zip(
            *[F.col(f"{array_col}.{field}").alias(field) for field in fields]
        )
    parent_cols = [
        name for name in df.columns if name != array_col and name not in fields
    ]
    return explode_with_position(df, items, pos, "_item").select(
        *parent_cols, pos, "_item.*"
    )


def collect_nested(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    fields: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Group by ``keys`` and collect ``fields`` into the struct array ``output_col``, sorted by the unique ``order_col``.

    The keys must define groups of bounded size, such as one page or one numbered chunk of a larger group.
    """
    sorted_items = F.sort_array(
        F.collect_list(F.struct(order_col, F.struct(*fields).alias("child")))
    )
    return df.groupBy(*keys).agg(*aggregates, sorted_items["child"].alias(output_col))


def zip_by_position(
    df: DataFrame, primary_col: str, item_col: str, pos: str, strides: Mapping[str, int]
) -> DataFrame:
    """Zip parallel arrays into one row per element of ``primary_col``.

    Each array in ``strides`` is replaced by the row's slice of it, one stride long. The slice is shorter
    if the array ends early, and null if the array is null. Extra elements are ignored.
    """

    def build_struct(element: Column, index: Column) -> Column:
        slices = [
            F.slice(name, index * stride + 1, stride).alias(name)
            for name, stride in strides.items()
        ]
        return F.struct(element.alias(item_col), *slices)

    return flatten(
        df.withColumn(primary_col, F.transform(primary_col, build_struct)).drop(
            *strides
        ),
        primary_col,
        pos=pos,
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once when a later filter uses them.

    Predicate pushdown would copy them into the filter and evaluate them again for the output. Wrapping them
    in a generator blocks that optimization.
    """
    packed = F.array(F.struct(*alias_columns(columns)))
    unpacked = {name: F.col("_once")[name] for name in columns}
    return df.withColumn("_once", F.explode(packed)).withColumns(unpacked).drop("_once")


def melt(
    df: DataFrame,
    cols: Sequence[str],
    ids: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot the numeric ``cols`` into rows of ``ids``, ``metric`` and ``value``."""
    long_df = df.unpivot(
        list(ids),
        [F.col(name).cast("double").alias(name) for name in cols],
        "metric",
        "value",
    )
    return long_df if keep_nulls else long_df.filter(F.col("value").isNotNull())


def normalize_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then lowercase every column name."""
    return df.toDF(*[(renames or {}).get(name, name).lower() for name in df.columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literal values, given column by column, without using a Python worker."""
    arrays = [F.lit(list(values)).alias(name) for name, values in columns.items()]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*arrays)))


def rebalance_by_key(df: DataFrame, key: str, sort_col: str) -> DataFrame:
    """Repartition by ``key`` and sort each key's rows by ``sort_col``, splitting skewed keys across several tasks.

    AQE splits skewed keys after the shuffle. Without it, range partitioning is used, which reads ``df`` twice.
    """
    conf_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
    )
    is_adaptive = all(
        df.sparkSession.conf.get(conf_key).lower() == "true" for conf_key in conf_keys
    )
    repartitioned = (
        df.hint("rebalance", key)
        if is_adaptive
        else df.repartitionByRange(key, sort_col)
    )
    return repartitioned.sortWithinPartitions(key, sort_col)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so expensive per-row work uses every core. Larger scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= cores
        else df.repartition(cores)
    )
