"""Descriptive statistics. Results are exact, except for the ``approx_*`` functions.

Spark's ``percentile``, ``median`` and ``mode`` hold all distinct values of a group in the memory of a single
task. These operators instead count each distinct value and derive quantiles from the cumulative counts.
For high-cardinality groups, only the values near a quantile are sorted (see ``brackets``), across the cluster.
Input is in long format, with the number in a ``value`` column.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.arrays import numeric_array_literal
from pitchside.functions.boundaries import interpolate, tukey_fences
from pitchside.functions.columns import alias_columns
from pitchside.operators import brackets
from pitchside.operators.dedup import MERGE_SALTS
from pitchside.operators.joins import lookup
from pitchside.operators.ordering import number_rows_in_group, running_total
from pitchside.operators.reshape import create_literal_df, melt, union_all
from pitchside.workspace import materialize, measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Up to this many distinct values, sorting a group in one task is faster than narrowing it down with a sketch.
LARGE_GROUP = 100_000

# Probabilities become fractions with at most this denominator, so quantile positions use integer arithmetic.
_MAX_DENOMINATOR = 100_000

# A sketch of 2 ** 14 hashes is exact below that many items, and has a standard error of 0.8% above.
_SKETCH_BITS = 14


def _as_ratio(share: float) -> tuple[int, int]:
    return Fraction(share).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()


def _summarize(
    cells: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n``, linearly interpolated quantiles and ``extra_aggs`` from cells with a running count ``before``."""
    cumulative_count = F.col("before") + F.col("count")
    neighbours, quantile_cols = {}, {}
    for name, probability in probabilities.items():
        numerator, denominator = _as_ratio(probability)
        position = (F.col("total") - 1) * numerator
        neighbours[f"_{name}_low"] = F.min(
            F.when(cumulative_count * denominator > position, F.col("value"))
        )
        neighbours[f"_{name}_high"] = F.min(
            F.when((cumulative_count - 1) * denominator >= position, F.col("value"))
        )
        remainder = F.pmod((F.col("n") - 1) * numerator, denominator)
        quantile_cols[name] = interpolate(
            F.col(f"_{name}_low"), F.col(f"_{name}_high"), remainder, denominator
        )
    neighbour_aggs = alias_columns(neighbours)
    return (
        cells.groupBy(*by)
        .agg(F.sum("count").alias("n"), *neighbour_aggs, *extra_aggs)
        .withColumns(quantile_cols)
        .drop(*neighbours)
    )


def _contains_quantile_neighbour(share: float) -> Column:
    """Return whether a cell contains either of the two values used to interpolate the quantile at ``share``."""
    numerator, denominator = _as_ratio(share)
    position = (F.col("total") - 1) * numerator
    before = F.col("before")
    return ((before - 1) * denominator < position) & (
        position < (before + F.col("count")) * denominator
    )


class Distribution:
    """Per-group ``counts`` of each distinct value. Nulls are not counted, but all-null groups are retained."""

    def __init__(self, values: DataFrame, by: Sequence[str]) -> None:
        numeric_values = values.withColumn("value", F.col("value").cast("double"))
        frequencies = numeric_values.groupBy(*by, "value").agg(
            F.count("value").alias("count")
        )
        self.counts, metrics = measure(frequencies, rows=F.count("*"))
        self._by, self._large_groups = by, None
        if metrics["rows"] > LARGE_GROUP:
            group_sizes = self.counts.groupBy(*by).agg(
                F.count("*").alias("rows"), F.sum("count").alias("total")
            )
            large_groups, metrics = measure(
                group_sizes.filter(F.col("rows") > LARGE_GROUP), groups=F.count("*")
            )
            self._large_groups = large_groups if metrics["groups"] else None

    def summarize(
        self,
        probabilities: Mapping[str, float],
        *per_group: Column,
        per_cell: Sequence[Column] = (),
    ) -> DataFrame:
        """Return ``n``, a quantile for each named probability and the ``per_group`` aggregates over each group's cells.

        A cell is a bucket of values with a ``count``, a minimum (``value``), a maximum (``greatest``), a nearby
        ``anchor``, the ``per_cell`` aggregates, and its group's ``total`` and ``sum``. If the counts show that a bracket
        missed its quantile, all brackets are widened and the computation is retried, so sketch error never affects
        the result.
        """
        by = self._by
        value = F.col("value")
        count = F.col("count")
        cell_aggs = {
            "count": F.sum(count),
            "value": F.min(value),
            "greatest": F.max(value),
            "part": F.sum(value * count),
        }

        def aggregate_cells(bucketed: DataFrame) -> DataFrame:
            return bucketed.groupBy(*by, "anchor", "side").agg(
                *alias_columns(cell_aggs), *per_cell
            )

        if self._large_groups is None:
            group_window = Window.partitionBy(*by)
            before = F.sum(count).over(group_window.orderBy(value)) - count
            sums = {
                "before": before,
                "total": F.sum(count).over(group_window),
                "sum": F.sum("part").over(group_window),
            }
            cells = aggregate_cells(
                self.counts.repartition(*by or [1]).withColumns(
                    {"anchor": value, "side": F.lit(0)}
                )
            )
            return _summarize(cells.withColumns(sums), by, probabilities, *per_group)

        is_needed = reduce(
            operator.or_, map(_contains_quantile_neighbour, probabilities.values())
        )
        miss_count = F.count_if(is_needed & (value != F.col("greatest"))).alias(
            "_misses"
        )
        margin = brackets.MARGIN
        while True:
            cells = aggregate_cells(
                brackets.assign_quantile_buckets(
                    self.counts, by, self._large_groups, probabilities.values(), margin
                )
            )
            cumulative = running_total(
                cells, by, ["value"], "count", {"sum": F.col("part")}
            )
            summary, metrics = measure(
                _summarize(cumulative, by, probabilities, *per_group, miss_count),
                misses=F.sum("_misses"),
            )
            if not metrics["misses"]:
                return summary.drop("_misses")
            margin *= 10


def quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and an exact quantile for each named probability, per group."""
    return Distribution(values, by).summarize(probabilities)


def approx_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    relative_error: float,
) -> DataFrame:
    """Approximate ``quantiles`` in one pass with mergeable sketches. The rank error is at most ``relative_error * n``.

    Sketches are merged per salt, so no single task receives a sketch from every other task. Each partial result is
    then summarized by evenly spaced quantiles, each representing an equal fraction of its rows.
    """
    steps = math.ceil(2 / relative_error)
    grid = numeric_array_literal(
        [step / steps for step in range(1, steps + 1)], "double"
    )
    salted = values.withColumn("_salt", F.spark_partition_id() % MERGE_SALTS).groupBy(
        *by, "_salt"
    )
    partials = salted.agg(
        F.count("value").alias("rows"),
        F.percentile_approx("value", grid, 2 * steps).alias("values"),
    )
    grid_values = partials.select(*by, "rows", F.explode_outer("values").alias("value"))
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("rows").over(group_window.orderBy("value"))
    total = F.sum("rows").over(group_window)
    cdf = grid_values.withColumns(
        {"share": F.try_divide(cumulative_count, total), "total": total}
    )
    quantile_aggs = {
        name: F.min(F.when(F.col("share") >= probability, F.col("value")))
        for name, probability in probabilities.items()
    }
    return cdf.groupBy(*by).agg(
        F.expr(f"max(total) div {steps}").alias("n"), *alias_columns(quantile_aggs)
    )


def approx_distinct(df: DataFrame, by: str, item: str) -> DataFrame:
    """Return exact ``rows`` and approximate ``distinct`` counts per group, plus a grand total row with a null key.

    Sketches are first merged per salt, so no single task receives a sketch from every other task. The estimate
    depends only on the set of items, not on their order or on duplicates.
    """
    row_count = F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")
    salted = df.withColumn("_salt", F.spark_partition_id() % MERGE_SALTS).groupBy(
        by, "_salt"
    )
    partials = salted.agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(item, _SKETCH_BITS).alias("sketch"),
    )
    group_sketches = materialize(partials.groupBy(by).agg(row_count, merged_sketch))
    sketches = union_all([group_sketches, group_sketches.agg(row_count, merged_sketch)])
    return sketches.select(
        by, "rows", F.theta_sketch_estimate("sketch").alias("distinct")
    )


def sample_std(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation: exactly 0 if all values are equal, null for fewer than two values."""
    return F.when(
        F.count(value) > 1,
        F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value)),
    )


def describe_groups(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n``, mean, standard deviation, quartiles, range, smallest mode and bias-adjusted skewness per group."""
    n = F.col("n")
    value = F.col("value")
    count = F.col("count")
    # Each cell sums powers of the deviations from its anchor. The binomial theorem re-centres them on the group mean.
    power_sums = [
        F.sum(count * (value - F.col("anchor")) ** power).alias(f"_power{power}")
        for power in (1, 2, 3)
    ]
    s1, s2, s3 = (F.col(f"_power{power}") for power in (1, 2, 3))
    shift = F.col("anchor") - F.try_divide("sum", "total")
    summary = Distribution(values, by).summarize(
        QUARTILES,
        F.min(value).alias("minimum"),
        F.max("greatest").alias("maximum"),
        F.max("sum").alias("_sum"),
        F.sum(s2 + shift * (2 * s1 + shift * count)).alias("_squares"),
        F.sum(s3 + shift * (3 * s2 + shift * (3 * s1 + shift * count))).alias("_cubes"),
        F.min("_most_frequent")["value"].alias("mode"),
        per_cell=[*power_sums, F.min(F.struct(-count, value)).alias("_most_frequent")],
    )
    is_constant = F.col("minimum") == F.col("maximum")
    std = F.sqrt(F.try_divide("_squares", n - 1))
    skewness = F.try_divide(n * F.col("_cubes"), (n - 1.0) * (n - 2.0) * std**3)
    return summary.select(
        *by,
        n,
        F.when(is_constant, F.col("minimum"))
        .otherwise(F.try_divide("_sum", n))
        .alias("mean"),
        F.when(n > 1, F.when(is_constant, 0.0).otherwise(std)).alias("std"),
        "minimum",
        *QUARTILES,
        "maximum",
        (F.col("maximum") - F.col("minimum")).alias("value_range"),
        "mode",
        F.when(n > 2, F.when(is_constant, 0.0).otherwise(skewness)).alias("skewness"),
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one ``describe_groups`` row per numeric column, named in ``metric``, including columns with no values."""
    placeholders = create_literal_df(df.sparkSession, metric=cols)
    return describe_groups(
        melt(df, cols).unionByName(placeholders, allowMissingColumns=True), ["metric"]
    )


def null_counts(
    df: DataFrame, cols: Sequence[str], placeholders: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each ``field``'s total ``rows``, ``null_count`` and count of rows matching its ``placeholders`` condition."""
    placeholders = placeholders or {}
    field_stats = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("rows"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_if(placeholders.get(name, F.lit(False))).alias("placeholder_count"),
        )
        for name in cols
    ]
    return df.agg(F.array(*field_stats).alias("_figures")).select(F.inline("_figures"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``category`` per ``field``, with one-based ranks by count and by name."""
    long_df = df.unpivot([], list(cols), "field", "category").dropna()
    counts = long_df.groupBy("field", "category").count()
    by_count = number_rows_in_group(
        counts, ["field"], [F.desc("count"), "category"], "count_order"
    )
    by_name = number_rows_in_group(by_count, ["field"], ["category"], "sort_order")
    return by_name.withColumns(
        {name: F.col(name) + 1 for name in ("count_order", "sort_order")}
    )


def _with_iqr_fences(quartiles: DataFrame, iqr_multiplier: float) -> DataFrame:
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"), iqr_multiplier)
    return quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})


def box_stats(
    values: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return box plot statistics for each group with non-null keys: mean, quartiles, whiskers and outlier count."""
    distribution = Distribution(values.dropna(subset=["value"]), by)
    fences = _with_iqr_fences(distribution.summarize(QUARTILES), iqr_multiplier)
    value, count = F.col("value"), F.col("count")
    is_inlier = value.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        lookup(distribution.counts, fences, by, "inner")
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            (F.sum(value * count) / F.col("n")).alias("mean"),
            F.least(F.min(F.when(is_inlier, value)), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), "q3").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(count)).alias("outliers"),
        )
        .select(*by, "n", "mean", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def iqr_outliers(
    df: DataFrame,
    cols: Sequence[str],
    quartiles: DataFrame | None = None,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return each full row once per ``metric`` whose ``value`` lies strictly outside that column's IQR fences.

    Pass the result of ``describe`` as ``quartiles`` to avoid recomputing them. The fences, one row per
    column, are broadcast.
    """
    if quartiles is None:
        quartiles = quantiles(melt(df, cols), ["metric"], QUARTILES)
    fences = _with_iqr_fences(quartiles, iqr_multiplier).select(
        "metric", "lower_fence", "upper_fence"
    )
    value = F.col("value")
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    flagged = (
        melt(df, cols, df.columns)
        .join(F.broadcast(fences), "metric")
        .withColumn("side", side)
    )
    return flagged.dropna(subset=["side"])
