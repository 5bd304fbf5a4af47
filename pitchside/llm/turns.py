"""Normalize conversation turns and split them into bounded segments, so no task holds an entire long conversation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import lookup
from pitchside.operators.ordering import running_total
from pitchside.workspace import measure


def normalize_turns(
    turns: DataFrame, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping rows with a null ``conv_id``.

    A null ``role`` or ``text`` becomes an empty string.
    """
    return turns.select(
        F.col(conv_id).cast("bigint").alias("conv_id"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).dropna(subset="conv_id")


def turn_digest() -> Column:
    """Return the SHA-256 digest of a turn's ``role`` and ``text``, truncated to 16 bytes."""
    payload = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return F.unhex(F.left(F.sha2(payload, 256), F.lit(32)))


def with_segments(
    turns: DataFrame, order_by: Sequence[str], size: int, weight: Column | None = None
) -> DataFrame:
    """Add ``segment``, which increments every ``size`` turns in ``order_by`` order, and ``n_segments``.

    ``weight`` lets one turn count as several, which may leave some segments empty. Only conversations longer than one
    segment are sorted, with parallelism that scales with their number of turns.
    """
    if size < 1:
        raise ValueError("A segment needs room for a turn.")
    weight = F.lit(1) if weight is None else weight
    long_convs = (
        turns.groupBy("conv_id")
        .agg(F.sum(weight).alias("room"))
        .filter(F.col("room") > size)
    )
    long_ids, metrics = measure(long_convs.select("conv_id"), rows=F.count("*"))
    single_segment_cols = {
        "segment": F.lit(0).cast("bigint"),
        "n_segments": F.lit(1).cast("bigint"),
    }
    if not metrics["rows"]:
        return turns.withColumns(single_segment_cols)

    long_turns = lookup(turns, long_ids, ["conv_id"], "left_semi").withColumn(
        "room", weight
    )
    segment_cols = {
        "segment": F.expr(f"before div {size}"),
        "n_segments": F.expr(f"(total - 1) div {size} + 1"),
    }
    segmented = (
        running_total(long_turns, ["conv_id"], order_by, "room")
        .withColumns(segment_cols)
        .select(*turns.columns, *segment_cols)
    )
    return (
        lookup(turns, long_ids, ["conv_id"], "left_anti")
        .withColumns(single_segment_cols)
        .unionByName(segmented)
    )
