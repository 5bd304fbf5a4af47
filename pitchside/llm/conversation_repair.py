"""Repair conversations for training: an optional system turn followed by alternating user and assistant turns.

The text is shuffled once into bounded-size segments and never leaves the JVM. Python receives a few bytes of metadata
per turn and plans the edits (``edit_paths``), which Spark then applies. Segments of a long conversation are planned
in parallel: each first computes a small table of transition costs between all state pairs, and those tables
determine the entry and exit state of each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitchside.llm.edit_paths import (
    BLANK,
    DUPLICATE,
    ENDS,
    OPENING,
    SOUND,
    STATES,
    TRUNCATED,
    EditPaths,
    find_boundary_states,
)
from pitchside.llm.texts import WHITESPACE, slices_by_size
from pitchside.llm.turns import normalize_turns, turn_digest, with_segments
from pitchside.operators.joins import lookup
from pitchside.workspace import store

_MAX_TURNS_PER_BATCH = 8192
_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_TRANSITION_TABLES_TYPE = pa.struct(
    dict.fromkeys(["costs", "ranks"], pa.list_(pa.int64()))
)
# ``place`` is the source turn's index in its segment (null if inserted). ``role`` is the new role (null if unchanged).
_SOURCES_TYPE = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_PLAN_TYPE = pa.struct(
    dict.fromkeys([*_FAULT_CODES, "cost"], pa.int64())
    | {"audit": pa.string(), "sources": _SOURCES_TYPE}
)
_ROLE_BY_INITIAL = {"u": "user", "a": "assistant"}
_TURN_ORDER_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class RepairResult:
    """The output of conversation repair.

    ``report`` has one row per conversation. ``segments`` holds each conversation's repaired ``turns`` in up to
    ``n_segments`` arrays.
    """

    report: DataFrame
    segments: DataFrame

    @property
    def turns(self) -> DataFrame:
        """Return one row per repaired turn, with ``role`` and ``text``. ``segment`` and ``place`` define the order."""
        exploded = self.segments.select(
            "conv_id", "segment", F.posexplode("turns").alias("place", "turn")
        )
        return exploded.select("conv_id", "segment", "place", "turn.*")


def _annotate_turns(
    turns: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Assign each turn to a segment and add a ``mark`` struct with the metadata needed for edit planning."""
    turn_weight = F.floor(F.octet_length("text") * (segment_turns / segment_bytes)) + 1
    segmented = with_segments(
        turns, _TURN_ORDER_COLUMNS, segment_turns, turn_weight
    ).withColumn("digest", turn_digest())
    range_aggs = F.min("segment").alias("first_segment"), F.max("segment").alias(
        "last_segment"
    )
    digest_ranges = (
        segmented.filter(F.col("n_segments") > 1)
        .groupBy("conv_id", "digest")
        .agg(*range_aggs)
    )
    segmented = lookup(
        segmented,
        digest_ranges.filter(F.col("first_segment") < F.col("last_segment")),
        ["conv_id", "digest"],
    )

    last_byte = F.substring(F.rtrim("text", F.lit(WHITESPACE)).cast("binary"), -1, 1)
    fault = (
        F.when(last_byte == b"", BLANK)
        .when(F.col("segment") > F.col("first_segment"), DUPLICATE)
        .when(last_byte.isin(b".", b"!", b"?"), SOUND)
        .otherwise(TRUNCATED)
    )
    initial = F.substring("role", 1, 1)
    normalized_initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return segmented.withColumn(
        "mark",
        F.struct(normalized_initial.alias("initial"), fault.alias("fault"), "digest"),
    )


def _solve_edit_paths(
    turn_metadata: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, EditPaths]]:
    """Batch segments of similar length and yield each batch's row indices, per-segment fault counts and edit paths."""
    sizes = turn_metadata.value_lengths().to_numpy()
    sort_order = np.argsort(sizes, kind="stable")
    for batch in slices_by_size(sizes[sort_order], _MAX_TURNS_PER_BATCH):
        row_indices = sort_order[batch]
        turns, segment_ids = turn_metadata.take(row_indices).flatten(), np.repeat(
            np.arange(len(row_indices)), sizes[row_indices]
        )
        is_duplicate = np.ones(len(turns), bool)
        dedup_keys = (
            segment_ids << 32
            | turns.field("digest").dictionary_encode().indices.to_numpy()
        )
        is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
        faults = turns.field("fault").to_numpy()
        faults = np.where(is_duplicate & (faults != BLANK), DUPLICATE, faults)
        initials = np.frombuffer(
            "".join(turns.field("initial").to_pylist()).encode(), np.uint8
        )
        fault_counts = np.array(
            [
                np.bincount(segment_ids[faults == fault], minlength=len(row_indices))
                for fault in _FAULT_CODES.values()
            ]
        )
        yield row_indices, fault_counts, EditPaths(initials, faults, sizes[row_indices])


def _compute_transition_tables(turn_metadata: Column) -> Column:
    """Compute a segment's ``costs`` and ``ranks`` for every pair of entry and exit states."""

    @F.arrow_udf(from_arrow_type(_TRANSITION_TABLES_TYPE))
    def compute_tables(segments: pa.Array) -> pa.Array:
        tables = {}
        for row_indices, _, paths in _solve_edit_paths(segments):
            costs, ranks = (
                values.reshape(len(row_indices), -1)
                for values in (paths.costs, paths.ranks)
            )
            tables.update(zip(row_indices.tolist(), zip(costs, ranks)))
        return pa.array(
            [tables[i] for i in range(len(segments))], _TRANSITION_TABLES_TYPE
        )

    return compute_tables(turn_metadata)


def _get_turn_sources(audit: str, initials: str) -> list[tuple[int | None, str | None]]:
    positions = count()
    steps = [
        (edit, None if edit == "I" else next(positions), initial)
        for edit, initial in zip(audit, initials)
    ]
    return [
        (position, None if edit == "K" else _ROLE_BY_INITIAL[initial])
        for edit, position, initial in steps
        if edit != "D"
    ]


def _plan(turn_metadata: Column, entry_state: Column, exit_state: Column) -> Column:
    """Return a segment's fault counts and the ``cost``, ``audit`` and ``sources`` of its minimum-cost edit path."""

    @F.arrow_udf(from_arrow_type(_PLAN_TYPE))
    def plan_edits(
        segments: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        plans = {}
        for row_indices, fault_counts, paths in _solve_edit_paths(segments):
            costs, audits, initials = paths.least(
                entry_states.to_numpy()[row_indices],
                exit_states.to_numpy()[row_indices],
            )
            batch_plans = zip(
                *fault_counts.tolist(),
                costs.tolist(),
                audits,
                map(_get_turn_sources, audits, initials),
            )
            plans.update(zip(row_indices.tolist(), batch_plans))
        return pa.array([plans[i] for i in range(len(segments))], _PLAN_TYPE)

    return plan_edits(turn_metadata, entry_state, exit_state)


def _group_by_segment(annotated_turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER_COLUMNS, "mark"))
    ).alias("turns")
    return annotated_turns.groupBy("conv_id", "segment", "n_segments").agg(sorted_turns)


def _resolve_boundary_states(segments: DataFrame) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each segment in multi-segment conversations."""
    output_columns = ["conv_id", "segment", "entry", "exit"]

    def resolve_states(tables: pa.Table) -> pa.Table:
        tables = tables.sort_by("segment")
        flat_arrays = (
            tables[name].combine_chunks().flatten().to_numpy()
            for name in _TRANSITION_TABLES_TYPE.names
        )
        states = find_boundary_states(
            *(values.reshape(-1, len(STATES), len(STATES)) for values in flat_arrays)
        )
        return pa.table(
            [tables["conv_id"], tables["segment"], states[:-1], states[1:]],
            output_columns,
        )

    transitions = segments.select(
        "conv_id",
        "segment",
        _compute_transition_tables(F.col("turns.mark")).alias("tables"),
    )
    grouped = transitions.select("conv_id", "segment", "tables.*").groupBy("conv_id")
    return grouped.applyInArrow(
        resolve_states, ", ".join(f"{name} bigint" for name in output_columns)
    )


def _repair_segments(annotated_turns: DataFrame) -> DataFrame:
    """Return each segment's repaired ``turns``, its plan metrics and the original-turn statistics for the report."""

    def build_repaired_turn(source: Column) -> Column:
        original = F.get("turns", source.place)
        return F.struct(
            F.coalesce(source.role, original.role).alias("role"),
            F.coalesce(original.text, F.lit("")).alias("text"),
        )

    boundary_states = _resolve_boundary_states(
        _group_by_segment(annotated_turns.filter(F.col("n_segments") > 1))
    )
    segments = lookup(
        _group_by_segment(annotated_turns), boundary_states, ["conv_id", "segment"]
    ).fillna({"entry": OPENING, "exit": ENDS})
    planned = segments.withColumn(
        "plan", _plan(F.col("turns.mark"), F.col("entry"), F.col("exit"))
    )
    distinct_turn_numbers = F.array_distinct(F.array_compact("turns.turn"))
    return planned.select(
        "conv_id",
        "segment",
        "n_segments",
        F.transform("plan.sources", build_repaired_turn).alias("turns"),
        *[f"plan.{name}" for name in (*_FAULT_CODES, "cost", "audit")],
        F.array_join("turns.mark.initial", "").alias("initials"),
        F.array_min("turns.turn").alias("low"),
        F.array_max("turns.turn").alias("high"),
        F.size(distinct_turn_numbers).alias("n_numbers"),
    )


def _build_report(segments: DataFrame) -> DataFrame:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("segment", "audit", "initials", "low", "high"))
    ).alias("parts")
    raw_gap_count = (
        F.max("high").cast("decimal(20)") - F.min("low") + 1 - F.sum("n_numbers")
    )
    sum_aggs = [F.sum(name).alias(name) for name in (*_FAULT_CODES, "cost")]
    boundary_overlap_count = F.size(
        F.filter("parts", lambda part, i: part.low == F.get("parts", i - 1).high)
    )
    illegal_transition_count = F.regexp_count(
        F.array_join("parts.initials", ""), F.lit("(?!su|ua|au).(?=.)")
    )
    return (
        segments.groupBy("conv_id")
        .agg(sorted_parts, raw_gap_count.alias("unused"), *sum_aggs)
        .select(
            "conv_id",
            F.coalesce(F.col("unused") + boundary_overlap_count, F.lit(0))
            .try_cast("bigint")
            .alias("gaps"),
            *_FAULT_CODES,
            illegal_transition_count.cast("bigint").alias("illegal"),
            "cost",
            F.array_join("parts.audit", "").alias("audit"),
        )
    )


def repair_conversations(
    turns: DataFrame,
    *,
    segment_turns: int = 1024,
    segment_bytes: int = 8 * 1024 * 1024,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each turn is assigned the first fault that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (does not end in one of ``.!?``). Keeping a turn costs 0, changing its role to
    user or assistant costs 1, deleting it costs 2, and inserting an empty turn costs 5. Blank and duplicate turns are
    always deleted; retaining a truncated turn adds 5.

    The report counts the faults, the ``illegal`` role transitions and the ``gaps`` in the turn numbers (null on bigint
    overflow). ``audit`` has one letter per edit operation; ties on ``cost`` are broken by choosing the first audit
    string in ASCII order. Each segment holds at most ``segment_turns`` turns and ``segment_bytes`` of text, not
    counting the text of its last turn. Neither limit affects the result.

    Turns are sorted by turn number (nulls first), then role, then text, so a repeated row counts as a duplicate. Null
    roles and texts are treated as empty strings, and texts are compared in full regardless of length. Rows with a null
    ``conv_id`` are dropped, and empty input produces empty output. Other columns are ignored.
    """
    annotated_turns = _annotate_turns(
        normalize_turns(turns, conv_id, turn, role, text), segment_turns, segment_bytes
    )
    segments = store(_repair_segments(annotated_turns))
    return RepairResult(
        _build_report(segments),
        segments.select("conv_id", "segment", "n_segments", "turns"),
    )
