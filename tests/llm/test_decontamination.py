import random
import re
import tracemalloc

import numpy as np
import pytest

from pitchside.llm import queries
from pitchside.llm.cgk import Sequences, build_index
from pitchside.llm.decontamination import find_contamination
from tests.compare import assert_same_rows, read_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    read_generated_documents,
    make_edge_case_documents,
    generate_prose,
)


def fewest_edits(item, text):
    """Return the minimum Levenshtein distance between the item and any substring of the text, using the full DP table."""
    text, positions = np.array(text), np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for word in item:
        candidate_costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text != word), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return int(costs.min())


def apply_random_edits(words, n_edits, rng, filler_word):
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [filler_word] * n_inserted
    return words


def test_search_meets_recall_target_without_false_positives():
    rng = random.Random(1)

    def sample_words(count):
        return rng.choices(
            range(1, 3001), [1 / rank for rank in range(1, 3001)], k=count
        )

    items = [sample_words(rng.choice([rng.randint(10, 70), 150])) for _ in range(120)]
    injected_leaks = [
        (item_id, len(items[item_id]) // 10 + extra_edits)
        for item_id in range(120)
        for extra_edits in (0, 0, 0, 0, 2, -99)
    ]
    texts = [
        sample_words(rng.randrange(20))
        + apply_random_edits(items[item_id], edits, rng, 0)
        + sample_words(rng.randrange(20))
        for item_id, edits in injected_leaks
    ]
    index = build_index(
        Sequences.of([*map(np.array, items)]), edit_share=0.1, recall=0.97, seed=0
    )
    matches = index.search(Sequences.of([*map(np.array, texts)]))

    assert all(
        fewest_edits(items[item_id], texts[text_id])
        == edits
        <= len(items[item_id]) // 10
        for (text_id, item_id), edits in matches.items()
    )
    ground_truth = {
        (text_id, item_id): fewest_edits(items[item_id], texts[text_id])
        for text_id, (item_id, _) in enumerate(injected_leaks)
    }
    assert all(pair in matches for pair, edits in ground_truth.items() if edits == 0)
    assert (
        np.mean(
            [
                pair in matches
                for pair, edits in ground_truth.items()
                if edits == len(items[pair[1]]) // 10
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("taken", "put"),
    [(1, 0), (0, 1), (1, 1)],
    ids=["deletions", "insertions", "substitutions"],
)
@pytest.mark.parametrize("n_words", [10, 30, 60, 400])
def test_recall_holds_with_same_edit_on_every_tenth_word(n_words, taken, put):
    items = np.random.default_rng(n_words).integers(1, 3000, (100, n_words))
    edited_copies = {}
    for item_id, item in enumerate(items):
        for offset in range(10):
            edited_copies[item_id, offset] = words = item.tolist()
            for pos in reversed(range(offset, n_words, 10)):
                words[pos : pos + taken] = [0] * put
    index = build_index(Sequences.of(list(items)), edit_share=0.1, recall=0.97, seed=0)
    matches = index.search(
        Sequences.of([np.pad(words, 5) for words in edited_copies.values()])
    )
    assert (
        np.mean(
            [
                (text_id, item_id) in matches
                for text_id, (item_id, _) in enumerate(edited_copies)
            ]
        )
        >= 0.96
    )


def test_repetitive_page_is_fully_searched_in_bounded_memory():
    items = [
        np.array([*[1] * 40, *range(2 + 10 * item_id, 12 + 10 * item_id)])
        for item_id in range(200)
    ]
    page = np.ones(500_000, np.int64)
    page[-9:], page[250_000:250_010] = items[7][40:49], items[199][40:]
    index = build_index(Sequences.of(items), edit_share=0.1, recall=0.97, seed=0)
    tracemalloc.start()
    matches, (_, peak_bytes) = (
        index.search(Sequences.of([page, page[:-1]])),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        matches == {(0, 7): 1, (0, 199): 0, (1, 7): 2, (1, 199): 0}
        and peak_bytes < 200 * 2**20
    )


def test_job_matches_brute_force_edit_distances_on_edited_copies(spark, tmp_path):
    rng = random.Random(3)
    items = [
        re.findall(r"\w+", generate_prose(seed, rng.randint(12, 90)).lower())
        for seed in range(20)
    ]
    texts = [
        [
            "before",
            *apply_random_edits(item, rng.randrange(len(item) // 10 + 3), rng, "other"),
            "after",
        ]
        for item in items * 8
    ]
    data_dir = write_data_dir(
        tmp_path,
        benchmark=enumerate(map(" ".join, items)),
        documents=[(doc_id, " ".join(text), "a") for doc_id, text in enumerate(texts)],
    )
    distances = {
        (doc_id, item_id): fewest_edits(item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    ground_truth = {
        (doc_id, str(item_id), edits)
        for (doc_id, item_id), edits in distances.items()
        if edits <= len(items[item_id]) // 10
    }
    leaks_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    matches = set(leaks_df.select("doc_id", "items", "fewest_edits").collect())
    assert {leak for leak in ground_truth if not leak[2]} <= matches <= ground_truth
    assert 0.97 * len(ground_truth) <= len(matches) < len(texts)


def test_job_finds_exactly_the_leaked_items_in_generated_documents(spark, medium_data):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_rows(medium_data, "benchmark")
    }
    expected = []
    for doc_id, text, _ in read_generated_documents(medium_data):
        normalized_text = normalize(text)
        leaked_ids = [
            str(item_id) for item_id, item in items.items() if item in normalized_text
        ]
        expected.append(
            (
                doc_id,
                bool(leaked_ids),
                len(leaked_ids),
                ",".join(leaked_ids),
                0 if leaked_ids else None,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.benchmark_leaks(spark, medium_data), expected)


@pytest.mark.parametrize(
    "block_bytes", [30, 2**20], ids=["several blocks", "one block"]
)
def test_handles_edge_case_rows(spark, block_bytes):
    question = generate_prose(1, 30, line_words=30)
    essay = generate_prose(2, 3000, line_words=3000)
    items = [
        (5, question),
        (4, question),
        (None, generate_prose(3, 12)),
        (6, None),
        (7, ""),
        (8, "?!"),
        (9, "Zebra"),
        (10, essay),
    ]
    items += [
        (11, f"{generate_prose(5, 10)}\n{generate_prose(6, 9)}"),
        (12, f"{generate_prose(7, 9)}\n{generate_prose(5, 10)}"),
    ]
    words = question.split()
    leaks_by_text = {
        f"Quiz: “{question.upper().replace(' ', ', ')}”": [
            (4, False, 0),
            (5, False, 0),
        ],
        " ".join([*words[:10], "oops", *words[10:]]): [(4, False, 1), (5, False, 1)],
        " ".join(words[:20]): [],
        " ".join(words[20:]): [],
        f"{generate_prose(3, 12)} a zebra.": [(None, False, 0), (9, False, 0)],
        f"{generate_prose(4, 40_000)} {' '.join(essay.split()[2:])}": [(10, False, 2)],
        f"{generate_prose(5, 10)} {generate_prose(6, 9)}": [
            (11, False, 0),
            (12, True, 0),
        ],
        generate_prose(5, 10): [(11, True, 0), (12, True, 0)],
        generate_prose(6, 9): [],
    }
    rows = [
        *make_edge_case_documents(),
        *[(1, text, "a") for text in leaks_by_text] * 2,
    ]
    result_df = find_contamination(
        create_test_df(spark, rows),
        create_test_df(spark, items, "benchmark"),
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, text, leaks_by_text.get(text, []), bool(leaks_by_text.get(text)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, [*map(tuple, row.leaks)], row.contaminated)
            for row in result_df.collect()
        ],
        expected,
    )
    assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, "?!")]], ids=["no items", "no words"]
)
def test_empty_benchmark_flags_no_documents(spark, items):
    result_df = find_contamination(
        create_test_df(spark, make_edge_case_documents()),
        create_test_df(spark, items, "benchmark"),
    )
    assert result_df.select("leaks", "contaminated").collect() == [([], False)] * len(
        make_edge_case_documents()
    )


def test_search_udf_runs_once_without_shuffle(spark, small_data, capsys):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    find_contamination(docs_df, benchmark_df).filter("not contaminated").select(
        *docs_df.columns
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
