"""Correlations between pairs of columns. Each pair uses only the rows where both values are present."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.arrays import numeric_array_literal
from pitchside.functions.distributions import correlation_p_value
from pitchside.operators.ordering import average_ranks
from pitchside.operators.reshape import create_literal_df

Pair = tuple[str, str]
PAIR_NAME_COLUMNS = ("x_metric", "y_metric")

# Up to this many pairs, exploding to one row per pair in the JVM is cheaper than transferring the columns to NumPy.
_FEW_PAIRS_THRESHOLD = 20
_MOMENT_COLUMNS = (
    "n",
    "x_mean",
    "y_mean",
    "x_min",
    "y_min",
    "x_max",
    "y_max",
    "sxx",
    "syy",
    "sxy",
)
# Floating-point error can leave a perfect correlation this far from 1.
_ROUNDING_TOLERANCE = 16 * 2.0**-52


def unpivot_pairs(
    df: DataFrame, pairs: Sequence[Pair], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``pair`` (an index into ``pairs``), ``x`` and ``y``, dropping incomplete pairs."""
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    col_indices = numeric_array_literal(
        [[cols.index(x), cols.index(y)] for x, y in pairs], "array<int>"
    )
    packed = df.select(
        *id_cols,
        F.array(*[F.col(name).cast("double") for name in cols]).alias("_values"),
    )
    exploded = packed.select("*", F.posexplode(col_indices).alias("pair", "_at"))
    x, y = (F.col("_values")[F.col("_at")[side]] for side in (0, 1))
    return exploded.select(*id_cols, "pair", x.alias("x"), y.alias("y")).dropna(
        subset=["x", "y"]
    )


def with_pair_names(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Replace the ``pair`` index with the pair's column names, as ``x_metric`` and ``y_metric``."""
    name_cols = [
        F.lit(list(metrics))[F.col("pair")].alias(name)
        for name, metrics in zip(PAIR_NAME_COLUMNS, zip(*pairs))
    ]
    return df.select(*name_cols, *[name for name in df.columns if name != "pair"])


def co_moments(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``x`` and ``y`` per group: ``n``, mean, min, max, and centered sums of squares and cross-products."""
    n = F.count("x")
    return points.groupBy(*by).agg(
        n.alias("n"),
        *[F.avg(axis).alias(f"{axis}_mean") for axis in "xy"],
        *[F.min(axis).alias(f"{axis}_min") for axis in "xy"],
        *[F.max(axis).alias(f"{axis}_max") for axis in "xy"],
        (F.var_pop("x") * n).alias("sxx"),
        (F.var_pop("y") * n).alias("syy"),
        (F.covar_pop("x", "y") * n).alias("sxy"),
    )


def _update_moments(moments: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Merge ``points``, one per column, into a pair's ``_MOMENT_COLUMNS`` values (Chan, Golub and LeVeque, 1979)."""
    if not (batch_n := points.shape[1]):
        return moments
    (n,), mean, mins, maxs, sums_of_squares = np.split(moments, [1, 3, 5, 7])
    centered, delta = (
        points - (batch_mean := points.mean(axis=1))[:, None],
        batch_mean - mean,
    )
    products = centered @ centered.T + np.outer(delta, delta) * (
        n * batch_n / (n + batch_n)
    )
    extrema = np.minimum(mins, points.min(axis=1)), np.maximum(maxs, points.max(axis=1))
    return np.hstack(
        [
            n + batch_n,
            mean + delta * (batch_n / (n + batch_n)),
            *extrema,
            sums_of_squares + products[[0, 1, 0], [0, 1, 1]],
        ]
    )


def _moments_from_batches(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute ``co_moments`` by ``pair`` without unpivoting, by merging vectorised per-partition aggregates."""
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    initial_moments = [0.0, 0.0, 0.0, np.inf, np.inf, -np.inf, -np.inf, 0.0, 0.0, 0.0]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.tile(initial_moments, (len(pairs), 1))
        for batch in batches:
            values = {name: batch[name].to_numpy(zero_copy_only=False) for name in cols}
            is_valid = {name: ~np.isnan(column) for name, column in values.items()}
            for i, (x, y) in enumerate(pairs):
                both_valid = is_valid[x] & is_valid[y]
                moments[i] = _update_moments(
                    moments[i], np.array([values[x][both_valid], values[y][both_valid]])
                )
        yield pa.record_batch(
            {
                "pair": np.arange(len(pairs), dtype=np.int32),
                **dict(zip(_MOMENT_COLUMNS, moments.T)),
            }
        )

    numeric_df = df.select(*[F.col(name).cast("double") for name in cols])
    partial_moments = numeric_df.mapInArrow(
        aggregate_partition,
        ", ".join(["pair int", *[f"{name} double" for name in _MOMENT_COLUMNS]]),
    )
    padded = partial_moments.unionByName(
        create_literal_df(df.sparkSession, pair=range(len(pairs))),
        allowMissingColumns=True,
    )
    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    means = {
        axis: F.try_divide(
            F.sum(n * F.col(f"{axis}_mean")).over(pair_window),
            F.sum(n).over(pair_window),
        )
        for axis in "xy"
    }
    delta = {axis: F.col(f"{axis}_mean") - F.col(axis) for axis in "xy"}
    return (
        padded.withColumns(means)
        .groupBy("pair")
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n"),
            *[F.max(axis).alias(f"{axis}_mean") for axis in "xy"],
            *[
                F.min(F.when(n > 0, F.col(f"{axis}_min"))).alias(f"{axis}_min")
                for axis in "xy"
            ],
            *[
                F.max(F.when(n > 0, F.col(f"{axis}_max"))).alias(f"{axis}_max")
                for axis in "xy"
            ],
            *[
                F.sum(F.col(f"s{a}{b}") + n * delta[a] * delta[b]).alias(f"s{a}{b}")
                for a, b in ("xx", "yy", "xy")
            ],
        )
    )


def pair_moments(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the ``co_moments`` of every pair in a single scan. A pair with no rows has ``n`` 0."""
    if len(pairs) > _FEW_PAIRS_THRESHOLD:
        return with_pair_names(_moments_from_batches(df, pairs), pairs)
    placeholders = create_literal_df(df.sparkSession, pair=range(len(pairs)))
    points = unpivot_pairs(df, pairs).unionByName(
        placeholders, allowMissingColumns=True
    )
    return with_pair_names(co_moments(points, ["pair"]), pairs)


def has_variance(axis: str) -> Column:
    """Check that a ``co_moments`` axis is not constant. Uses min and max, as rounding can make a variance nonzero."""
    return F.col(f"{axis}_min") < F.col(f"{axis}_max")


def _pearson_r() -> Column:
    r = F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))
    return F.when(
        has_variance("x") & has_variance("y"),
        F.when(F.abs(r) > 1 - _ROUNDING_TOLERANCE, F.signum(r)).otherwise(r),
    )


def with_p_value(correlations: DataFrame) -> DataFrame:
    """Add the two-sided ``p_value`` from ``n`` and ``r``. Both ``r`` and ``p_value`` are null when ``n`` is below 3."""
    masked = correlations.withColumn("r", F.when(F.col("n") >= 3, F.col("r")))
    return masked.withColumn("p_value", correlation_p_value(F.col("r"), F.col("n")))


def _pearson_test_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_p_value(moments.select(*keys, "n", _pearson_r().alias("r")))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``n`` and Pearson's ``r`` for every ordered pair of ``cols``. One triangle is computed, then mirrored."""
    moments = pair_moments(df, list(combinations_with_replacement(cols, 2)))
    x, y = (F.col(name) for name in PAIR_NAME_COLUMNS)
    r = _pearson_r()
    cells = F.array(F.struct(x, y), F.struct(y.alias("x_metric"), x.alias("y_metric")))
    triangle = moments.select(
        cells.alias("_cells"), "n", F.when(x == y, F.signum(r)).otherwise(r).alias("r")
    )
    return triangle.select(F.inline(F.array_distinct("_cells")), "n", "r")


def pearson_test(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return ``n``, Pearson's ``r`` and the two-sided ``p_value`` of each pair.

    ``r`` and ``p_value`` are null if there are fewer than three rows or either column is constant.
    """
    return _pearson_test_from_moments(pair_moments(df, pairs), PAIR_NAME_COLUMNS)


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Run Spearman's rank correlation test on ``x`` and ``y``, over the whole table or within each group."""
    ranked = average_ranks(df.select(*by, x, y).dropna(subset=[x, y]), [x, y], by)
    points = ranked.select(
        *by, F.col(f"{x}_rank").alias("x"), F.col(f"{y}_rank").alias("y")
    )
    return _pearson_test_from_moments(co_moments(points, by), by)
