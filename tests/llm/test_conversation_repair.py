"""Test conversation repair against an exhaustive search over valid role sequences. All turns here are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import edit_paths, queries
from pitchside.llm.conversation_repair import repair_conversations
from tests.compare import assert_same_rows, read_rows, collect_rows
from tests.llm.conversations import (
    find_min_cost_edits,
    group_sorted_turns,
    make_edge_case_turns,
    reference_repair,
    make_random_turns,
    sha256,
)
from tests.llm.corpus import write_data_dir, create_test_df, generate_prose
from tests.test_scale import LARGE_CLUSTER_CONF


def test_min_cost_audit_matches_reference_for_all_short_conversations():
    turn_types = [
        (role, fault)
        for role in "sua-"
        for fault in (edit_paths.SOUND, edit_paths.TRUNCATED)
    ]
    turn_types.append(("u", edit_paths.BLANK))
    conversations = [
        turns for length in range(1, 5) for turns in product(turn_types, repeat=length)
    ]
    initials, faults = np.array(
        [(ord(role), fault) for turns in conversations for role, fault in turns]
    ).T
    paths = edit_paths.EditPaths(
        initials, faults, np.array(list(map(len, conversations)))
    )
    costs, audits, _ = paths.least(
        *np.tile([[edit_paths.OPENING], [edit_paths.ENDS]], len(conversations))
    )
    templates = {
        edit_paths.SOUND: "{}.",
        edit_paths.TRUNCATED: "{}",
        edit_paths.BLANK: "",
    }
    for turns, cost, audit in zip(conversations, costs, audits):
        rows = [
            (pos, role, templates[fault].format(pos))
            for pos, (role, fault) in enumerate(turns)
        ]
        assert (cost, audit) == find_min_cost_edits(rows)[:2], turns


def test_ranks_match_audit_sort_order():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 40, 200)
    initials = rng.choice(np.frombuffer(b"uua", np.uint8), lengths.sum())
    paths = edit_paths.EditPaths(initials, np.zeros(len(initials), int), lengths)
    entry_states = rng.integers(0, 4, 200)
    exit_states = rng.integers(2, 4, 200)
    audits = paths.least(entry_states, exit_states)[1]
    ranks = paths.ranks[np.arange(200), entry_states, exit_states]
    assert np.array_equal(
        np.unique(ranks, return_inverse=True)[1],
        np.unique(audits, return_inverse=True)[1],
    )


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day!"),
        (1, 5, "user", " "),
        (1, 6, "user", "And what abo"),
    ]
    repairs = repair_conversations(create_test_df(spark, rows, "conversations"))
    assert collect_rows(repairs.report) == [(1, 2, 1, 1, 1, 4, 7, "KKDRDD")]
    turns = collect_rows(
        repairs.turns.orderBy("segment", "place").select("role", "text")
    )
    assert turns == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Good day!"),
    ]


@pytest.mark.parametrize("segment_turns", [1024, 4, 1])
def test_repairs_are_independent_of_segment_size(spark, settings, segment_turns):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        None,
    ]
    texts = [
        f"Text {i}{ending}" for i in range(5) for ending in (".", "! ", "?", "")
    ] + ["", None]
    rows = make_random_turns(segment_turns, 200, 14, roles, texts)
    rows = [
        (conv_id, turn // 2 or None, *rest) for conv_id, turn, *rest in rows
    ] + make_edge_case_turns()
    if segment_turns == 4:
        settings(LARGE_CLUSTER_CONF)
    repairs = repair_conversations(
        create_test_df(spark, rows, "conversations"), segment_turns=segment_turns
    )
    assert_same_rows(
        queries.describe_repairs(repairs),
        [reference_repair(*item) for item in group_sorted_turns(rows).items()],
    )


def test_long_conversation_is_repaired_with_bounded_row_size(spark):
    text = F.format_string("Turn %d.", F.col("id") % 50_000)
    turns_df = spark.range(60_001).select(
        F.col("id").alias("turn"), F.lit("user").alias("role"), text.alias("text")
    )
    repairs = repair_conversations(
        turns_df.withColumn("chat", F.lit(7)), conv_id="chat"
    )
    assert repairs.segments.agg(F.max(F.size("turns"))).first()[0] == 1024
    repaired_text = "\n".join(
        f"{('user', 'assistant')[turn % 2]}:Turn {turn}." for turn in range(50_000)
    )
    expected = (
        7,
        0,
        0,
        10_001,
        0,
        60_000,
        25_000 + 2 * 10_001,
        "KR" * 25_000 + "D" * 10_001,
        sha256(repaired_text),
    )
    assert collect_rows(queries.describe_repairs(repairs)) == [expected]


def test_segments_are_split_at_byte_limit(spark):
    rng = random.Random(5)
    texts = [
        generate_prose(seed, rng.choice([3, 40, 900])) + rng.choice([".", ""])
        for seed in range(12)
    ]
    rows = make_random_turns(5, 40, 12, ["user", "assistant"], texts)
    repairs = repair_conversations(
        create_test_df(spark, rows, "conversations"), segment_bytes=1000
    )
    sizes_by_segment = [
        [len(turn.text.encode()) for turn in row.turns if turn.text]
        for row in repairs.segments.collect()
    ]
    assert max(sum(turn_sizes[:-1]) for turn_sizes in sizes_by_segment) < 1000
    assert_same_rows(
        queries.describe_repairs(repairs),
        [reference_repair(*item) for item in group_sorted_turns(rows).items()],
    )


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    report_df = repair_conversations(
        create_test_df(spark, rows, "conversations")
    ).report
    assert collect_rows(report_df) == [(1, None, 0, 0, 0, 0, 0, "KK")]


def test_job_handles_generated_and_empty_input(spark, medium_data, tmp_path):
    conversations = group_sorted_turns(
        tuple(row.values()) for row in read_rows(medium_data, "conversations")
    )
    expected = [
        reference_repair(conv_id, turns) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(queries.conversation_repairs(spark, medium_data), expected)
    assert queries.conversation_repairs(spark, write_data_dir(tmp_path)).isEmpty()
