"""Least-squares regression lines and confidence bands for pairs of columns."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.boundaries import grid_point
from pitchside.operators.charts import Z_95
from pitchside.operators.correlation import (
    PAIR_NAME_COLUMNS,
    Pair,
    pair_moments,
    has_variance,
)
from pitchside.operators.sampling import SEED, random_key, derive_random_bits
from pitchside.workspace import materialize

_SUM_COLUMNS = ("n", "sx", "sy", "sxx", "sxy")
_WEIGHT_BATCH_SIZE = 256


def _slope() -> Column:
    return F.when(has_variance("x"), F.try_divide("sxy", "sxx"))


def trend_lines(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Regress y on x for each pair. Return ``slope`` and ``intercept`` (null if x is constant) and the range of x."""
    intercept = F.col("y_mean") - _slope() * F.col("x_mean")
    return pair_moments(df, pairs).select(
        *PAIR_NAME_COLUMNS,
        "n",
        _slope().alias("slope"),
        intercept.alias("intercept"),
        "x_min",
        "x_max",
    )


def _plottable_pair_moments(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    return pair_moments(df, pairs).filter((F.col("n") >= 3) & has_variance("x"))


def _evaluate_on_grid(moments_df: DataFrame, num_points: int) -> DataFrame:
    """Evaluate each line on an evenly spaced grid, adding ``point``, ``x``, ``offset`` from the mean and ``fitted``."""
    x = grid_point(F.col("x_min"), F.col("x_max"), F.col("point"), num_points)
    offset = x - F.col("x_mean")
    grid_df = moments_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    return grid_df.withColumns(
        {"x": x, "offset": offset, "fitted": F.col("y_mean") + _slope() * offset}
    )


def trend_bands(
    df: DataFrame, pairs: Sequence[Pair], num_points: int = 100
) -> DataFrame:
    """Return fitted values and a normal-approximation 95% confidence band at ``num_points`` points per line."""
    n = F.col("n")
    offset = F.col("offset")
    fitted = F.col("fitted")
    residual_variance = F.greatest(
        F.col("syy") - _slope() * F.col("sxy"), F.lit(0.0)
    ) / (n - 2)
    margin = Z_95 * F.sqrt(
        residual_variance * (1 / n + F.try_divide(offset * offset, "sxx"))
    )
    band = [(fitted - margin).alias("band_low"), (fitted + margin).alias("band_high")]
    return _evaluate_on_grid(_plottable_pair_moments(df, pairs), num_points).select(
        *PAIR_NAME_COLUMNS, "point", "x", "fitted", *band
    )


def _poisson_lookup_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)


def _resampled_sums(
    batches: Iterator[pa.RecordBatch],
    centres: dict[Pair, tuple[float, float]],
    resamples: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's ``_SUM_COLUMNS`` for every pair and resample, centred on the pair's means."""
    poisson_table = _poisson_lookup_table()
    stream_ids = np.arange(-(-resamples // 4))
    sums = np.zeros((len(centres) * len(_SUM_COLUMNS), resamples))
    for batch in batches:
        terms = []
        for pair, centre in centres.items():
            dx, dy = (
                batch[name].to_numpy(zero_copy_only=False) - mean
                for name, mean in zip(pair, centre)
            )
            terms.append(
                np.where(
                    np.isnan(dx + dy), 0.0, [np.ones(len(dx)), dx, dy, dx * dx, dx * dy]
                )
            )
        terms = np.vstack(terms)
        hashes = batch["_draw"].to_numpy()
        for start in range(0, len(hashes), _WEIGHT_BATCH_SIZE):
            chunk = slice(start, start + _WEIGHT_BATCH_SIZE)
            sums += (
                terms[:, chunk]
                @ poisson_table[
                    derive_random_bits(hashes[chunk, None], stream_ids).view(np.uint16)[
                        :, :resamples
                    ]
                ]
            )
    for (x, y), pair_sums in zip(centres, np.split(sums, len(centres))):
        key_columns = {
            "x_metric": [x] * resamples,
            "y_metric": [y] * resamples,
            "resample": np.arange(resamples),
        }
        yield pa.record_batch(key_columns | dict(zip(_SUM_COLUMNS, pair_sums)))


def bootstrap_bands(
    df: DataFrame,
    pairs: Sequence[Pair],
    key_cols: Sequence[str],
    num_points: int = 100,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Like ``trend_bands``, but with a bootstrap confidence band that remains valid for skewed data.

    Uses the Poisson bootstrap, which lets executors approximate sampling with replacement independently. Each row
    gets a Poisson(1) weight per resample, derived from a hash of its unique ``key_cols`` and the resample index.
    Each task accumulates the weighted moments of all resamples in a single scan, so rows are never replicated.
    """
    cols = dict.fromkeys(name for pair in pairs for name in pair)
    hashed_df = materialize(
        df.select(
            random_key(key_cols, seed).alias("_draw"),
            *[F.col(name).cast("double") for name in cols],
        )
    )
    moments_df = materialize(_plottable_pair_moments(hashed_df, pairs))
    centres = {
        (row.x_metric, row.y_metric): (row.x_mean, row.y_mean)
        for row in moments_df.collect()
    }
    if not centres:
        return trend_bands(hashed_df, pairs, num_points)

    schema = ", ".join(
        [
            "x_metric string, y_metric string, resample bigint",
            *[f"{name} double" for name in _SUM_COLUMNS],
        ]
    )
    partial_sums_df = hashed_df.mapInArrow(
        partial(_resampled_sums, centres=centres, resamples=resamples), schema
    )
    sums_df = partial_sums_df.groupBy(*PAIR_NAME_COLUMNS, "resample").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    n, sx, sy, sxx, sxy = map(F.col, _SUM_COLUMNS)
    centred_sxx = sxx - sx * sx / n
    slope = F.when(
        centred_sxx > 1e-12 * sxx, (sxy - sx * sy / n) / centred_sxx
    ).otherwise(0.0)
    fits_df = sums_df.filter(n > 0).select(
        *PAIR_NAME_COLUMNS, slope.alias("slope"), ((sy - slope * sx) / n).alias("level")
    )

    # Both sides of the join are bounded: ``num_points`` grid rows and ``resamples`` fits per pair.
    grid_df = _evaluate_on_grid(moments_df, num_points).select(
        *PAIR_NAME_COLUMNS, "point", "x", "fitted", "offset", "y_mean"
    )
    prediction = F.col("y_mean") + F.col("level") + F.col("slope") * F.col("offset")
    by_point = fits_df.join(F.broadcast(grid_df), list(PAIR_NAME_COLUMNS)).groupBy(
        *PAIR_NAME_COLUMNS, "point", "x", "fitted"
    )
    bounds_df = by_point.agg(F.percentile(prediction, [0.025, 0.975]).alias("ends"))
    return bounds_df.withColumns(
        {"band_low": F.col("ends")[0], "band_high": F.col("ends")[1]}
    ).drop("ends")
