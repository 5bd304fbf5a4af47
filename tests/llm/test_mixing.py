from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.llm import queries
from pitchside.llm.mixing import apply_mix, named_weights, pivotal_sample, plan_mix
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    read_generated_documents,
    make_edge_case_documents,
    generate_prose,
    split_words,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_is_within_half_a_document_of_target(spark, medium_data, tmp_path):
    rows = [
        *read_generated_documents(medium_data),
        *make_edge_case_documents(),
        (1, "", "😀"),
        (2, "x", "\uffff"),
        (3, "x", ""),
    ]
    rows += [(4, generate_prose(4, 30), "repeats")] * 400
    mix = queries.source_mix(spark, write_data_dir(tmp_path, documents=rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in mix],
        [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows],
    )

    by_source = defaultdict(list)
    for row in mix:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size <= 2 * row.size for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_inclusion_rate_matches_fraction_regardless_of_size(spark):
    row_id = F.col("id")
    size = row_id % 3 * 7 + 1
    fraction = row_id % 2 * 0.5 + 0.2
    columns = {
        "pool": F.lit("one"),
        "key": row_id.cast("string").cast("binary"),
        "size": size,
        "fraction": fraction,
    }
    candidates_df = spark.range(30_000).withColumns(
        {**columns, "words": size * fraction, "n_claims": F.lit(30_000)}
    )
    sampled_counts = (
        candidates_df.join(
            pivotal_sample(candidates_df, 30_000, fan_in=16, seed=5), "key"
        )
        .groupBy("size", "fraction")
        .count()
        .collect()
    )
    assert all(
        count / 5000 == pytest.approx(fraction, abs=0.025)
        for _, fraction, count in sampled_counts
    )
    assert sum(size * count for size, _, count in sampled_counts) == pytest.approx(
        30_000 * 8 * 0.45, abs=7.5
    )


def test_mix_follows_plan_independent_of_row_order_and_partitioning(spark):
    rows = [
        (i % 90, generate_prose(i % 100, 20), "abc"[i % 3]) for i in range(150)
    ] * 2 + [(None, None, None)]
    docs_df = create_test_df(spark, rows)
    weighting = named_weights({"a": 3, "b": 1})
    plan_df = plan_mix(docs_df, weighting, share=0.7, fan_in=8)
    assert_same_rows(
        plan_mix(
            create_test_df(spark, rows[::-1]).repartition(7),
            weighting,
            share=0.7,
            fan_in=8,
        ),
        collect_rows(plan_df),
    )

    mixed_df = apply_mix(docs_df, plan_df)
    sampled_rows = collect_rows(mixed_df.select("source", "doc_id", "text", "copy"))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row[0] for row in sampled_rows) == pytest.approx(
        {"a": 157.5, "b": 52.5}, abs=0.5
    )
    assert_extra_columns_preserved(mixed_df)
