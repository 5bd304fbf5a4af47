"""Test the corpus jobs under large-cluster conditions: no table is small enough to broadcast and executors are lost."""

import pytest

import corpus_pipeline
from pitchside.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.test_scale import LARGE_CLUSTER_CONF, losing_the_executor

JOBS = [
    queries.simhash_groups,
    queries.page_archives,
    queries.repeated_passages,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.shared_prefixes,
    queries.conversation_repairs,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_executor_loss(spark, small_data, settings, job):
    expected = collect_rows(job(spark, small_data))
    settings(LARGE_CLUSTER_CONF)
    with losing_the_executor(spark):
        assert_same_rows(job(spark, small_data), expected)
