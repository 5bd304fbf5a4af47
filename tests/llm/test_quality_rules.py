import numpy as np
import pyarrow as pa
import pytest

from pitchside.llm import queries
from pitchside.llm.quality_rules import (
    RATIO_THRESHOLDS,
    fit_label_model,
    score_with_rules,
)
from tests.compare import assert_same_rows, read_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    read_generated_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.statistics import reference_counts, reference_ratios, word_length


def reference_rule_counts(text):
    counts = reference_counts(text)
    failed = counts.n_words < 20 or 100 * counts.n_repeat_words > 30 * counts.n_words
    return (
        counts.n_words,
        counts.word_chars,
        counts.n_symbols,
        counts.n_dup_lines,
        counts.n_repeat_words,
        failed,
    )


def reference_votes(text):
    counts = reference_counts(text)
    rules = [
        *[
            (reference_ratios(counts)[name], *thresholds)
            for name, thresholds in RATIO_THRESHOLDS.items()
        ],
        (abs(word_length(counts) - 5.5), 1.5, 3),
        (counts.n_symbols / (counts.n_words + 10), 0.1, 0.3),
        (counts.n_words**0.75 / (counts.n_distinct_words + 1), 1, 1.5),
    ]
    return [
        bool(counts.n_words) * ((value <= good_max) - (value >= poor_min))
        for value, good_max, poor_min in rules
    ]


def reference_posteriors(votes):
    """Run expectation-maximisation on per-document votes, using the same weak prior as the operator."""
    p_good = (votes >= 0).all(axis=1) * 1.0
    prior_weight = 10 + 0.005 * len(votes)
    for _ in range(300):
        joint = []
        for posterior, label, class_prior, prior_accuracy in (
            (p_good, 1, 0.8, 0.98),
            (1 - p_good, -1, 0.2, 0.4),
        ):
            accuracies = (
                posterior @ (votes == label) + prior_weight * prior_accuracy
            ) / (posterior @ (votes != 0) + prior_weight)
            likelihood = np.select(
                [votes == label, votes == -label], [accuracies, 1 - accuracies], 1
            ).prod(axis=1)
            joint.append((posterior.sum() + prior_weight * class_prior) * likelihood)
        p_good = joint[0] / sum(joint)
    return p_good


def test_rule_verdicts_match_reference_counts_and_unseen_labels(
    spark, medium_data, tmp_path
):
    phrase = " ".join("abcdefghijklmno")
    texts = [
        "x " * 8,
        "x " * 9,
        "a\na\n a\n\n\n \n \na\r",
        *[f"{phrase} {generate_prose(1, n)} {phrase}" for n in (69, 70)],
    ]
    rows = [
        *read_generated_documents(medium_data),
        *make_edge_case_documents(),
        *[(-1, text, "a") for text in texts],
    ]
    verdicts = queries.rule_verdicts(
        spark, write_data_dir(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(doc_id, *reference_rule_counts(text)) for doc_id, text, _ in rows],
    )
    assert not any(row.kept for row in verdicts if row.base_failed)

    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    for label in (0, 1):
        predictions = [
            row.kept
            for row in verdicts
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.97


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random(20_000) < 0.65, 1, -1)
    accuracies = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.55])
    is_correct = rng.random((20_000, 6)) < accuracies
    has_vote = rng.random((20_000, 6)) < 0.8
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    votes_df = spark.createDataFrame(
        pa.table({"truth": true_labels, "votes": votes.tolist()})
    )
    model = fit_label_model(votes_df, 6)
    assert model.good_share == pytest.approx(0.65, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_poor == pytest.approx(accuracies, abs=0.06)

    model_accuracy = np.mean(
        [
            (prob >= 0.5) == (label == 1)
            for label, prob in collect_rows(
                votes_df.select("truth", model.probability(votes_df.votes))
            )
        ]
    )
    assert (
        model_accuracy
        > 0.95
        > 0.7
        > np.mean((votes >= 0).all(axis=1) == (true_labels == 1))
    )


@pytest.mark.parametrize("collected_patterns", [10, 10_000])
def test_twenty_rule_model_matches_reference_in_spark_and_on_driver(
    spark, collected_patterns
):
    rng = np.random.default_rng(2)
    true_labels = np.where(rng.random((3000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((3000, 20)) < 0.85, 1, -1)
        * (rng.random((3000, 20)) < 0.6)
    )
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})),
        20,
        "votes",
        collected_patterns,
    )
    assert model.expect(votes) == pytest.approx(reference_posteriors(votes), abs=1e-6)


def test_rule_verdicts_match_reference_end_to_end(spark, medium_data):
    rows = read_generated_documents(medium_data)
    probs = reference_posteriors(
        np.array([reference_votes(text) for _, text, _ in rows])
    ).tolist()
    expected = [
        (row[0], prob >= 0.5 and not reference_rule_counts(row[1])[-1], prob)
        for row, prob in zip(rows, probs)
    ]
    actual_df = queries.rule_verdicts(spark, medium_data).select(
        "doc_id", "kept", "quality_probability"
    )
    assert_same_rows(actual_df, expected, tolerance=1e-5)


def test_keeps_all_documents_in_a_clean_corpus(spark):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, generate_prose(doc_id, 20 + doc_id), "a") for doc_id in range(200)],
    ]
    scored_df = score_with_rules(create_test_df(spark, rows))
    actual = scored_df.select("quality_probability", "objecting_rules").collect()
    assert len(actual) == len(rows) and all(
        prob > 0.5 and not failed_rules for prob, failed_rules in actual
    )
    assert_extra_columns_preserved(scored_df)
