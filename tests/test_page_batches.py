"""Test the size of the Arrow batches of HTML sent to Python workers. All pages are synthetic."""

import pytest
from pyspark import AccumulatorParam

from pitchside.plans import extraction, refresh
from pitchside.schemas import STRING
from pitchside.sources.layouts import Layout
from pitchside.sources.pages import parse_pages
from tests import handmade
from tests.compare import assert_same_rows, collect_rows

MAX_BATCH_BYTES = 8_000_000


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return an accumulator tracking the size in bytes of the largest batch sent to a Python worker."""
    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def track_batch_sizes(batches):
        for batch in batches:
            max_bytes.add(batch.nbytes)
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(track_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return max_bytes


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    """Write the dirty tables, padding squad and stats pages with HTML comments to 48 MB per page kind."""
    tables = handmade.make_dirty_tables()
    pages = tables["site_pages"] = [dict(page) for page in tables["site_pages"]]
    for kind in ("squad", "stats"):
        successful_fetches = [
            page
            for page in pages
            if page["kind"] == kind and page["status"] == 200 and page["html"]
        ]
        for page in successful_fetches:
            page["html"] = (
                f"<!--{'x' * (48_000_000 // len(successful_fetches))}-->{page['html']}"
            )
    return handmade.write_tables(tmp_path_factory.mktemp("long"), **tables)


def test_pages_are_reassembled_across_chunk_and_batch_boundaries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [
        "x" * length + suffix
        for length in range(503, 513)
        for suffix in ("", "𝔘", "é€𝔘" * 700)
    ]
    pages_df = spark.createDataFrame(
        enumerate([None, "", *[f"<p>{text}" for text in texts]]), "id int, html string"
    )
    parsed_df = parse_pages(pages_df, text=Layout(lambda page: page.text, STRING))
    assert_same_rows(parsed_df, enumerate([None, None, *texts]))


def test_parse_new_fetches_limits_batch_size(
    spark, long_pages, odd_data, largest_batch
):
    result = collect_rows(extraction.parse_new_fetches(spark, long_pages))
    assert 0 < largest_batch.value < MAX_BATCH_BYTES
    assert_same_rows(extraction.parse_new_fetches(spark, odd_data), result)


def test_extract_squads_limits_batch_size(spark, long_pages, odd_data, largest_batch):
    result = collect_rows(extraction.extract_squads(spark, long_pages))
    assert 0 < largest_batch.value < MAX_BATCH_BYTES
    assert_same_rows(extraction.extract_squads(spark, odd_data), result)


def test_refresh_from_pages_limits_batch_size(
    spark, long_pages, odd_data, largest_batch
):
    result = collect_rows(refresh.refresh_from_pages(spark, long_pages))
    assert 0 < largest_batch.value < MAX_BATCH_BYTES
    assert_same_rows(refresh.refresh_from_pages(spark, odd_data), result)


def test_extract_player_stats_limits_batch_size(
    spark, long_pages, odd_data, largest_batch
):
    result = collect_rows(extraction.extract_player_stats(spark, long_pages))
    assert 0 < largest_batch.value < MAX_BATCH_BYTES
    assert_same_rows(extraction.extract_player_stats(spark, odd_data), result)
