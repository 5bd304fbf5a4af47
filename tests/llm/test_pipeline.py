from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchside.llm import queries
from pitchside.workspace import get_shared_dir, store
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    make_edge_case_documents,
    generate_prose,
)

JOBS = [
    queries.boilerplate_free_texts,
    queries.simhash_groups,
    queries.license_labels,
    queries.quality_scores,
    queries.page_archives,
    queries.repeated_passages,
    queries.personal_data,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.rule_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    footer = "Share this page with your friends."
    question = generate_prose(500, 25)
    clean_rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 5 + 4 * doc_id)}\n{footer}",
            f"site{doc_id % 12}",
        )
        for doc_id in range(60)
    ]
    # Synthetic low-quality text: prose with symbols after every word.
    low_quality_rows = [
        (doc_id, generate_prose(doc_id, 90).replace(" ", "$$$ "), "site1")
        for doc_id in range(100, 120)
    ]
    injected_rows = [
        (200, footer, "site1"),
        (201, clean_rows[40][1].replace("B", "b"), "site2"),
        (202, f"{generate_prose(202, 99)} {question}", "site3"),
    ]
    labels = [
        *[(doc_id, 1) for doc_id in (*range(50), *range(9000, 9011))],
        *[(doc_id, 0) for doc_id in range(100, 115)],
    ]
    data_dir = write_data_dir(tmp_path, labels=labels, benchmark=[(1, question)])

    docs_df = create_test_df(
        spark,
        clean_rows + low_quality_rows + injected_rows + make_edge_case_documents(),
    ).withColumns({"score": F.lit(-1), "leaks": F.lit(-1)})
    removed_ids_by_stage = [set(range(100, 120)), {200}, {201, 9001, 9002}, {202}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        } == removed_ids, name
    assert docs_df.count() == docs_df.distinct().count()

    mixed_df = corpus_pipeline.STAGES[-1][1](
        spark, docs_df.withColumn("copy", F.lit("replaced")), data_dir
    )
    rows = mixed_df.collect()
    assert all(
        footer not in row.text
        and row.n_chars == len(row.text)
        and row.score == row.leaks == -1
        for row in rows
    )
    assert {row.copy for row in rows} == {0, 1}
    assert_extra_columns_preserved(mixed_df)


def test_keeps_one_copy_of_an_article_regardless_of_source_count(spark):
    footer = "Share this page with your friends."
    articles = {n_sites: generate_prose(n_sites, 150) for n_sites in (9, 10, 50)}
    duplicate_rows = [
        (100 * n + site, text, f"site{site}")
        for n, text in articles.items()
        for site in range(n)
    ]
    unique_rows = [
        (site, generate_prose(100 + site, 60), f"site{site}") for site in range(12)
    ]
    docs_df = create_test_df(
        spark,
        [
            (doc_id, f"{text}\n{footer}", source)
            for doc_id, text, source in duplicate_rows + unique_rows
        ],
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = store(stage(spark, docs_df, "unused"))
    expected = [*unique_rows, *[row for row in duplicate_rows if row[2] == "site0"]]
    assert sorted(docs_df.select("doc_id", "text", "source").collect()) == expected


def test_run_writes_mix_and_leaves_no_intermediate_corpus_copies(
    spark, tmp_path, out_dir
):
    data_dir = write_data_dir(
        tmp_path,
        documents=[(doc_id, generate_prose(doc_id, 50), "a") for doc_id in range(20)],
    )
    existing_files = set(Path(get_shared_dir(spark)).glob("table-*/*.parquet"))
    assert (
        corpus_pipeline.run(spark, data_dir, out_dir).count()
        == spark.read.parquet(out_dir).count()
        == 30
    )
    new_files = (
        set(Path(get_shared_dir(spark)).glob("table-*/*.parquet")) - existing_files
    )
    assert not any("n_chars" in pq.read_schema(path).names for path in new_files)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path)).collect() == []
