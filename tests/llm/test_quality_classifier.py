import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import queries
from pitchside.llm.quality_classifier import fit_quality_model, score_quality
from pitchside.llm.text_statistics import text_statistics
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


def reference_posteriors(classes, points, pooling, shrinkage):
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / sum(map(len, classes))
    diagonal_cov = np.diag(np.vstack(classes).var(axis=0) + 1e-4)
    log_joint = []
    for samples in classes:
        covariance = (1 - pooling) * np.cov(samples.T, bias=True) + pooling * pooled_cov
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal_cov
        centred = points - samples.mean(axis=0)
        distances = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
        log_joint.append(
            np.log(len(samples) + 1)
            - distances / 2
            - np.linalg.slogdet(covariance)[1] / 2
        )
    return np.exp(log_joint[1] - np.logaddexp(*log_joint)).tolist()


def test_text_statistics_match_reference(spark, small_data):
    texts = ["no no NO! 12 -- 3a € ©\nno no NO! 12 -- 3a € ©", "𝔘 \ue000 <a|b> \u00ad"]
    rows = [
        *read_generated_documents(small_data),
        *make_edge_case_documents(),
        *[(1, text, "a") for text in texts],
    ]
    actual_df = (
        create_test_df(spark, rows)
        .select(text_statistics("text").alias("found"))
        .select("found.*")
    )
    assert actual_df.columns == list(vars(reference_counts("")))
    assert_same_rows(
        actual_df, [vars(reference_counts(text)).values() for _, text, _ in rows]
    )


def test_scores_match_reference_end_to_end(spark, medium_data):
    def extract_features(counts):
        ratio_features = np.arcsin(np.sqrt([*reference_ratios(counts).values()]))
        return [np.log1p(counts.n_words), np.log(word_length(counts)), *ratio_features]

    points = {
        doc_id: extract_features(reference_counts(text))
        for doc_id, text, _ in read_generated_documents(medium_data)
    }
    train_rows = [
        row
        for row in read_rows(medium_data, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5
    ]
    classes = [
        np.array(
            [points[row["doc_id"]] for row in train_rows if row["quality"] == label]
        )
        for label in (0, 1)
    ]
    scores = reference_posteriors(
        classes, np.array([*points.values()]), pooling=0.2, shrinkage=0.05
    )
    actual = dict(
        collect_rows(
            queries.quality_scores(spark, medium_data).select("doc_id", "score")
        )
    )
    assert actual == pytest.approx(dict(zip(points, scores)), abs=1e-7)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(0.5, 0.4, size=(140, 3)),
    ]
    points = np.vstack(classes)
    rows = [
        (index, *point, int(index >= 60)) for index, point in enumerate(points.tolist())
    ]
    labelled_df = spark.createDataFrame(rows, ["n", "a", "b", "c", "label"])
    features = [*map(F.col, "abc")]
    model = fit_quality_model(
        labelled_df, features, "label", pooling=0.3, shrinkage=0.1
    )
    expected = reference_posteriors(classes, points, pooling=0.3, shrinkage=0.1)
    assert_same_rows(
        labelled_df.select("n", model.score(features)), enumerate(expected)
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    scored_rows = collect_rows(queries.quality_scores(spark, medium_data))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scored_rows)
    holdout = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in holdout.items()
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in holdout else label)
        for doc_id, label in labels.items()
    ]
    new_source_rows = [
        (doc_id, text, "elsewhere")
        for doc_id, text, _ in read_generated_documents(medium_data)
    ]
    assert_same_rows(
        queries.quality_scores(
            spark,
            write_data_dir(tmp_path, documents=new_source_rows, labels=flipped_labels),
        ),
        scored_rows,
        1e-6,
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    # Synthetic low-quality text: prose with symbols after every word.
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 40 + 9 * doc_id).replace(
                " ", " " if doc_id % 2 else "### "
            ),
            "a",
        )
        for doc_id in range(40)
    ]
    labels = [
        *[(doc_id, doc_id % 2) for doc_id in range(30)] * 2,
        (1, None),
        (None, 1),
        (3, 7),
        (777, 0),
        (9001, 0),
        (9001, 1),
    ]
    scored_df = score_quality(
        create_test_df(spark, rows + make_edge_case_documents()),
        create_test_df(spark, labels, "labels"),
    )
    actual = collect_rows(scored_df.select("doc_id", "score"))
    assert len(actual) == len(rows + make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert [round(dict(actual)[doc_id]) for doc_id in range(30, 40)] == [0, 1] * 5
    assert dict(actual)[9000] == dict(actual)[9001]
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_test_df(spark, [(1, "some text", "a"), (2, None, "a")]).withColumn(
        "score", F.lit("replaced")
    )
    assert_same_rows(
        score_quality(docs_df, create_test_df(spark, labels, "labels")).select("score"),
        [(score,)] * 2,
    )
