"""Test the prefix trie against a recursive reference implementation. All conversation turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from pitchside.llm import queries
from pitchside.llm.prefix_trie import prefix_trie
from tests.compare import assert_same_rows, read_rows
from tests.llm.conversations import (
    group_sorted_turns,
    make_edge_case_turns,
    reference_trie,
    make_random_turns,
)
from tests.llm.corpus import write_data_dir, create_test_df
from tests.test_scale import LARGE_CLUSTER_CONF


def test_builds_expected_nodes_and_endings(spark):
    texts = {
        3: ["a b", "c"],
        1: ["a b", "c", "d"],
        2: ["a b", "e f g"],
        7: ["a b", "c"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in texts.items()
        for turn, text in enumerate(turns)
    ]
    trie = prefix_trie(
        create_test_df(spark, rows, "conversations"),
        spark.createDataFrame([(9,), (1,)], "conv_id int"),
    )
    assert trie.nodes.columns[3:] == [
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "n_words",
    ]
    expected_nodes = [
        (1, 0, None, 5, 1, 2, 8, 0),
        (1, 1, 1, 4, 2, 2, 8, 2),
        (1, 2, 1, 3, 1, 1, 2, 1),
        (2, 2, 1, 1, 0, 1, 0, 3),
        (1, 3, 1, 1, 0, 1, 0, 1),
    ]
    assert_same_rows(trie.nodes, expected_nodes)
    endings_df = trie.endings.select("conv_id", "depth", F.explode("conv_ids"))
    assert_same_rows(
        endings_df, [(1, 0, 9), (1, 2, 3), (1, 2, 7), (2, 2, 2), (1, 3, 1)]
    )


@pytest.mark.parametrize(
    ("width", "shard_rows"), [(64, 50_000), (64, 9), (3, 25), (1, 100)]
)
def test_trie_is_independent_of_width_and_shard_size(
    spark, settings, width, shard_rows
):
    rows = (
        make_random_turns(
            width, 300, 9, ["user"] * 9 + ["assistant"], ["One."] * 5 + ["Two words."]
        )
        + make_edge_case_turns()
    )
    if width == 3:
        settings(LARGE_CLUSTER_CONF)
    conv_ids_df = spark.createDataFrame([(-9999,), (None,), (9001,)], "conv_id bigint")
    trie = prefix_trie(
        create_test_df(spark, rows, "conversations"),
        conv_ids_df,
        width=width,
        shard_rows=shard_rows,
    )
    assert_same_rows(
        queries.describe_trie(trie),
        reference_trie(group_sorted_turns(rows) | {-9999: []}),
    )


def test_large_duplicate_group_is_split_across_shards(spark):
    rows = [
        (conv_id, turn, "user", f"Turn {turn + conv_id % 3}.")
        for conv_id in range(3000)
        for turn in range(2)
    ]
    trie = prefix_trie(create_test_df(spark, rows, "conversations"), shard_rows=200)
    assert trie.endings.agg(F.max(F.size("conv_ids"))).first()[0] < 400
    assert_same_rows(
        queries.describe_trie(trie), reference_trie(group_sorted_turns(rows))
    )


def test_handles_conversations_that_diverge_after_a_long_shared_prefix(spark):
    turn = F.expr("id div 2")
    text = F.when(turn == 19_000, F.col("id").cast("string")).otherwise("Go on.")
    turns_df = spark.range(40_000).select(
        (F.col("id") % 2).alias("chat"), turn.alias("turn"), text.alias("text")
    )
    nodes_df = prefix_trie(
        turns_df.withColumn("role", F.lit("user")), conv_id="chat", shard_rows=100
    ).nodes
    shared_nodes = [
        (0, depth, 0, 2, 1 + (depth == 19_000), 2, 2 * (19_001 - depth))
        for depth in range(1, 19_001)
    ]
    assert_same_rows(
        nodes_df.filter("depth BETWEEN 1 AND 19000").drop("n_words"), shared_nodes
    )
    assert nodes_df.count() == 1 + 19_000 + 2 * 1000


def test_shared_prefixes_handles_generated_and_empty_input(
    spark, medium_data, tmp_path
):
    rows = [tuple(row.values()) for row in read_rows(medium_data, "conversations")]
    assert_same_rows(
        queries.shared_prefixes(spark, medium_data),
        reference_trie(group_sorted_turns(rows)),
    )
    assert queries.shared_prefixes(spark, write_data_dir(tmp_path)).isEmpty()
