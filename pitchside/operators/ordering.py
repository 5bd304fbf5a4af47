"""Row numbers, running totals and ranks that avoid processing a whole table or large group in a single task.

Rows are range-partitioned into partitions of roughly equal size, regardless of skew. Each partition
computes local counts and adds an offset for the preceding partitions. Range bounds are sampled, so
the partitions are materialized to shared storage before being read twice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.arrays import numeric_array_literal
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.operators.reshape import melt
from pitchside.workspace import materialize, store


def number_partitioned_rows(
    partitioned: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Like ``number_rows`` without the shuffle, for rows already range-partitioned by a prefix of ``order``.

    Each partition is written as a sorted Parquet file, with rows matching ``condition`` first. A row's number is its
    index in that file plus the count of matching rows in earlier files. Row numbers are computed on read rather than
    stored, and readers scan only the columns they use.
    """
    condition = F.lit(True) if condition is None else condition.eqNullSafe(True)
    sorted_df = partitioned.withColumn("_counted", condition).sortWithinPartitions(
        F.desc("_counted"), *order
    )
    stored = store(sorted_df.withColumn("_slice", F.spark_partition_id()))
    counts = dict(stored.filter("_counted").groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    row_number = F.get(
        numeric_array_literal(offsets, "bigint"), F.col("_slice")
    ) + F.col("_metadata.row_index")
    return (
        stored.withColumn(output_col, F.when(F.col("_counted"), row_number)).drop(
            "_counted", "_slice"
        ),
        offsets[-1],
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive zero-based row numbers in ``output_col``, and the count of numbered rows.

    ``order`` must be a total ordering. If ``condition`` is given, rows that do not match it get null. The result
    is written to storage, so reading it again does not recompute it.
    """
    return number_partitioned_rows(
        df.repartitionByRange(*order), order, output_col, condition
    )


def assign_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Add dense, zero-based surrogate keys using ``number_rows``."""
    return number_rows(df, order, output_col, condition)[0]


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, its sum over the group.

    ``order`` must be a total ordering within each group. Each entry in ``sums`` adds another group total.
    """
    sums = {"total": F.col(weight), **(sums or {})}
    range_partitioned = df.repartitionByRange(*by, *order)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )

    # A run is one group's rows within one partition. Wrapping its keys in a struct makes the join null-safe.
    run_keys = {"_hash": F.xxhash64(*by, "_slice"), "_run": F.struct(*by, "_slice")}
    run_totals = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(expr).alias(f"_{name}") for name, expr in sums.items()]
    )
    cumulative_window = Window.partitionBy(*by).orderBy("_slice")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = run_totals.withColumns(run_keys).select(
        *run_keys,
        (F.sum("_total").over(cumulative_window) - F.col("_total")).alias("_offset"),
        *[F.sum(f"_{name}").over(group_window).alias(name) for name in sums],
    )

    local_window = (
        Window.partitionBy(*run_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(run_keys).withColumn(
        "before", F.sum(weight).over(local_window) - F.col(weight)
    )
    joined = sort_merge_join(local_totals, offsets, run_keys).withColumn(
        "before", F.col("before") + F.col("_offset")
    )
    return joined.drop(*run_keys, "_slice", "_offset")


def number_rows_in_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's zero-based row number within its group as ``output_col``. Scales to groups of any size."""
    cumulative = running_total(df.withColumn("_one", F.lit(1)), by, order, "_one")
    return cumulative.withColumnRenamed("before", output_col).drop("_one", "total")


def average_ranks(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_rank`` for each column: the ascending rank from 1 within ``by``, with ties given their average rank.

    Only distinct values are sorted, so a very frequent value costs no more than any other.
    """
    counts = melt(df, cols, by).groupBy(*by, "metric", "value").count()
    cumulative = running_total(counts, [*by, "metric"], ["value"], "count")
    rank = F.col("before") + (F.col("count") + 1) / 2
    ranks = materialize(cumulative.select(*by, "metric", "value", rank.alias("rank")))
    for name in cols:
        column_ranks = (
            ranks.filter(F.col("metric") == name)
            .drop("metric")
            .toDF(*by, name, f"{name}_rank")
        )
        df = lookup(df, column_ranks, [*by, name])
    return df
