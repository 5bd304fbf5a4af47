import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchside.llm import queries, substring_dedup
from pitchside.llm.substring_dedup import remove_repeated_substrings
from pitchside.llm.suffix_arrays import (
    Text,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    read_generated_documents,
    make_edge_case_documents,
    generate_prose,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abababababab", b"aaaaaaaaaaaaaaaaab"]),
    min_size=1,
).map(b"".join)


def reference_substring_dedup(rows, window):
    """Yield (doc_id, text bytes, removed spans, kept bytes) per row, counting every window to find duplicates."""
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        data[start : start + window]
        for data in texts
        for start in range(len(data) - window + 1)
    )
    for (doc_id, _, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, data, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTES, st.integers(2, 40))
def test_suffix_array_lcp_and_anchors_match_definitions(data, depth):
    text = Text(data, depth)
    windows = [data[start : start + depth] for start in range(len(data))]
    suffix_order = sorted(range(len(data)), key=windows.__getitem__)
    assert build_suffix_array(text).tolist() == suffix_order
    lcp = [
        len(commonprefix([windows[left], windows[right]]))
        for left, right in zip(suffix_order, suffix_order[1:])
    ]
    assert build_lcp_array(text, np.array(suffix_order)).tolist() == [0, *lcp]
    if len(data) >= depth:
        full_windows = windows[: len(data) - depth + 1]
        anchors, offsets = text.anchors()
        assert len(
            set(
                zip(
                    full_windows,
                    anchors,
                    offsets - np.arange(len(full_windows)),
                    strict=True,
                )
            )
        ) == len(set(full_windows))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(REPETITIVE_BYTES, min_size=1, max_size=7), min_size=1, max_size=3)
)
def test_merge_runs_finds_duplicate_windows_within_each_group(groups):
    data, entries = b"", []
    for group, runs in enumerate(groups):
        for run, chunk in enumerate(chunk.ljust(11, b"c") for chunk in runs):
            offset_by_window = {
                chunk[start : start + 11]: len(data) + start
                for start in range(len(chunk) - 10)
            }
            entries += [
                (offset, group, run, window)
                for window, offset in sorted(offset_by_window.items())
            ]
            data += chunk
    window_counts = Counter((group, window) for _, group, _, window in entries)
    duplicate_mask = merge_runs(
        Text(data, 11), *np.array([entry[:3] for entry in entries]).T
    )
    assert set(np.flatnonzero(duplicate_mask)) == {
        offset
        for offset, group, _, window in entries
        if window_counts[group, window] > 1
    }


def test_repeated_passages_match_brute_force_reference(spark, small_data, tmp_path):
    passage = "".join(random.Random(1).choices("abcdefgh", k=600))
    texts = [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{passage[200:399]}6",
        f"7{passage[200:399]}8",
        "x" * 200,
        "y" * 201,
    ]
    texts += [passage[400:500], passage[500:], passage[400:], "\0" * 300]
    rows = [
        *read_generated_documents(small_data),
        *make_edge_case_documents(),
        *[(-i, text, "a") for i, text in enumerate(texts, 1)],
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in reference_substring_dedup(rows, 200)
    ]
    assert [row[2] for row in expected[-10:]] == [200, 200, 0, 0, 0, 201, 0, 0, 0, 300]
    assert_same_rows(
        queries.repeated_passages(spark, write_data_dir(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize("max_runs", [3, 10_000])
def test_small_shards_and_skewed_anchors_do_not_affect_results(spark, max_runs):
    rng = random.Random(2)
    passages = [generate_prose(i, 3 + 2 * i) for i in range(8)] + ["é" * 400]
    texts = [
        "".join(
            rng.choice(passages)[rng.randrange(9) :] + generate_prose(rng.random(), 4)
            for _ in range(4)
        )
        for _ in range(150)
    ]
    rows = [
        (i % 140, text, "a")
        for i, text in enumerate(
            [*texts, generate_prose(7, 2000) + generate_prose(7, 50), None]
        )
    ]
    actual_df = remove_repeated_substrings(
        create_test_df(spark, rows), 30, shard_bytes=600, max_runs=max_runs
    )
    expected = [
        (doc_id, spans, kept_bytes, kept_bytes.decode(errors="replace"))
        for doc_id, _, spans, kept_bytes in reference_substring_dedup(rows, 30)
    ]
    assert_same_rows(
        [
            (
                row.doc_id,
                [*map(tuple, row.removed_spans)],
                bytes(row.kept_bytes),
                row.kept_text,
            )
            for row in actual_df.collect()
        ],
        expected,
    )
    assert_extra_columns_preserved(actual_df)


def test_splitting_skewed_anchors_bounds_group_size_and_shuffle_bytes(
    spark, monkeypatch
):
    original_split = substring_dedup._split_crowded
    captured_dfs = []

    def split_spy(runs_df, *limits):
        captured_dfs.extend([runs_df, original_split(runs_df, *limits)])
        return captured_dfs[-1]

    monkeypatch.setattr(substring_dedup, "_split_crowded", split_spy)
    passage = generate_prose(0, 40)[:170]
    rows = [
        (
            doc_id,
            generate_prose(doc_id % 1900, 40)
            + passage
            + generate_prose(5000 + doc_id, 40),
            "a",
        )
        for doc_id in range(1, 2000)
    ]
    actual_df = remove_repeated_substrings(
        create_test_df(spark, rows), max_runs=100
    ).select("doc_id", "kept_bytes")
    assert_same_rows(
        actual_df,
        [
            (doc_id, kept_bytes)
            for doc_id, _, _, kept_bytes in reference_substring_dedup(rows, 200)
        ],
    )

    max_group_sizes = [
        df.groupBy("anchor").agg(F.count_distinct("data").alias("n")).agg(F.max("n"))
        for df in captured_dfs
    ]
    shuffle_bytes = [df.agg(F.sum(F.length("data"))).first()[0] for df in captured_dfs]
    assert (
        max_group_sizes[0].first()[0] > 1000
        and max_group_sizes[1].first()[0] <= 100
        and shuffle_bytes[1] < 3 * shuffle_bytes[0]
    )
