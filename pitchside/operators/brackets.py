"""Sketch-based pruning for exact quantile computation.

A KLL sketch (Karnin, Lang and Liberty, 2016) of a group gives lower and upper bounds that contain each quantile with
high probability. Only the values inside those *brackets* need to be kept distinct and sorted. All other values can be
aggregated before the shuffle into one *bucket* per gap between brackets.
"""

import math
import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import alias_columns
from pitchside.operators.dedup import MERGE_SALTS
from pitchside.operators.joins import lookup

# A sketch of this size has a rank error below 0.14% with 99% confidence. The bracket margin is about twice that.
_SKETCH_SIZE, MARGIN = 2048, 0.003
# Sketches are unweighted, so each group's counts are scaled to at most this many items, with stochastic rounding.
_SKETCHED_ITEMS = 2_000_000


def _group_hash(by: Sequence[str]) -> Column:
    """Hash the grouping columns into a null-safe join key."""
    return F.xxhash64(F.lit(0), *by, *map(F.isnull, by)).alias("_group")


def _build_sketches(counts: DataFrame) -> DataFrame:
    """Build a ``sketch`` of the values in each ``_group``, using a salted two-stage aggregation."""
    num_copies = F.floor(
        F.col("count") * F.least(_SKETCHED_ITEMS / F.col("_total"), F.lit(1.0))
        + F.rand(0)
    ).cast("int")
    item = F.explode(F.array_repeat("value", num_copies)).alias("item")
    items = counts.filter(~F.isnan("value")).select("_group", item).dropna()
    salted = items.withColumn("_salt", F.spark_partition_id() % MERGE_SALTS).groupBy(
        "_group", "_salt"
    )
    partial_sketches = salted.agg(
        F.kll_sketch_agg_double("item", _SKETCH_SIZE).alias("sketch")
    )
    return partial_sketches.groupBy("_group").agg(
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")
    )


def _value_at_rank(rank: float) -> Column:
    """Estimate the value at ``rank``. Ranks outside (0, 1) are unbounded, as a sketch may omit the min and max."""
    if 0 < rank < 1:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return F.lit(math.inf if rank > 0 else -math.inf)


def assign_quantile_buckets(
    counts: DataFrame,
    by: Sequence[str],
    totals: DataFrame,
    probabilities: Collection[float],
    margin: float,
) -> DataFrame:
    """Assign each row of ``value`` and ``count`` to a bucket, identified by an ``anchor`` and a ``side`` of it.

    Groups with a ``total`` in ``totals`` get a bracket extending ``margin`` to either side of each probability.
    Values outside the brackets are anchored at a bracket bound. Every other value is its own anchor, with side 0.
    """
    value = F.col("value")
    bound_names = [(f"_low{i}", f"_high{i}") for i in range(len(probabilities))]
    bounds = {
        name: _value_at_rank(rank)
        for names, probability in zip(bound_names, sorted(probabilities))
        for name, rank in zip(names, (probability - margin, probability + margin))
    }
    hashed = counts.select("*", _group_hash(by))
    totals = totals.select(_group_hash(by), F.col("total").alias("_total"))
    brackets = _build_sketches(lookup(hashed, totals, ["_group"], "inner")).select(
        "_group", *alias_columns(bounds)
    )

    in_gap = reduce(
        operator.and_,
        [~value.between(F.col(low), F.col(high)) for low, high in bound_names],
    )
    anchor_bound = F.greatest(
        bound_names[0][0],
        *[F.when(value > F.col(high), F.col(high)) for _, high in bound_names],
    )
    bucket_cols = {
        "anchor": F.when(in_gap, anchor_bound).otherwise(value),
        "side": F.when(in_gap, F.when(value > anchor_bound, 1).otherwise(-1)).otherwise(
            0
        ),
    }
    return lookup(hashed, brackets, ["_group"]).select(
        *counts.columns, *alias_columns(bucket_cols)
    )
