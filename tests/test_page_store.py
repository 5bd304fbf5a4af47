"""Test incremental loads into the parsed page store and the crawl stages that read from it."""

import re

import pytest
from pyspark.sql import functions as F

from pitchside.entities.page_store import PageStore
from pitchside.functions.text import WHITESPACE
from pitchside.operators import joins
from pitchside.plans import crawl, extraction
from pitchside.sources.tables import read_table
from pitchside.sources.versions import Version
from tests import handmade, plain
from tests.compare import assert_same_rows, read_rows, collect_rows
from tests.test_scale import LARGE_CLUSTER_CONF, get_query_plan

NAME_LINK_SELECTORS = {
    "squad": "td.posrela td.hauptlink a",
    "stats": "table.inline-table td.hauptlink a",
}


def parse_names(html, kind):
    if kind in NAME_LINK_SELECTORS:
        return [
            plain.text_at(row, NAME_LINK_SELECTORS[kind])
            for row in plain.list_rows(html, kind)
        ]
    parsers = {
        "country": plain.leagues_on,
        "league": plain.teams_on,
        "team": lambda page: [plain.parse_header(page)],
    }
    return [fields[0] for fields in parsers[kind](html)]


def compute_expected_page_stats(data_dir):
    kinds = ("country", "league", "team", *NAME_LINK_SELECTORS)
    pages = [
        page
        for page in plain.get_successful_fetches(read_rows(data_dir, "site_pages"))
        if page["kind"] in kinds
    ]
    latest_by_url = plain.current(pages)
    for page in pages:
        names = parse_names(page["html"], page["kind"])
        run = 1 + (page["fetched_at"] >= extraction.NEW_FETCHES_SINCE)
        row_count = len(names) * (page["kind"] != "team")
        joined_names = "|".join(filter(None, map(plain.strip, names)))
        yield page["fetch_id"], page["url"], page["kind"], run, latest_by_url[
            page["url"]
        ] is page, row_count, joined_names


def make_team_fetch(fetch_id, url, name, minute=None):
    html = f'<h1 class="data-header__headline-wrapper--oswald">{name}</h1>'
    return handmade.make_fetch(fetch_id, url, html, "team", minute=minute)


@pytest.fixture
def pages_of(spark, tmp_path_factory):
    def make_pages_df(*fetches):
        return read_table(
            spark,
            handmade.write_tables(tmp_path_factory.mktemp("in"), site_pages=fetches),
            "site_pages",
        )

    return make_pages_df


def get_plan_steps_above_scans(plan, scan_substring):
    """Yield the plan nodes from scan to root for each file scan whose description contains ``scan_substring``."""
    ancestors = []
    for line in plan.replace(WHITESPACE, "").splitlines():
        step = line.lstrip(" :+-")
        ancestors = [
            *[node for node in ancestors if node[0] < len(line) - len(step)],
            (len(line) - len(step), step),
        ]
        if step.startswith("FileScan") and scan_substring in step:
            yield [name for _, name in reversed(ancestors)]


def test_incremental_runs_store_each_fetch_exactly_once(spark, any_data):
    assert_same_rows(
        extraction.parse_new_fetches(spark, any_data),
        compute_expected_page_stats(any_data),
    )


def test_parses_only_new_and_late_fetches_after_failed_commit(
    spark, pages_of, any_store, monkeypatch
):
    def fail_commit(version, note):
        raise InterruptedError

    store = PageStore(spark, f"{any_store}/parsed", buckets=3)
    store.add(
        pages_of(
            make_team_fetch(1, "a", "Old"),
            make_team_fetch(2, "a", "New"),
            make_team_fetch(3, "b", ""),
        )
    )
    # Replay the stored fetches with different content so that any reparsing shows up in the result.
    replayed = [
        make_team_fetch(fetch_id, url, "Parsed twice")
        for fetch_id, url in ((1, "a"), (2, "a"), (3, "b"))
    ]
    next_batch_df = pages_of(
        *replayed,
        *[make_team_fetch(-70, "a", "Late"), make_team_fetch(64, "b", "Newer")] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "commit", fail_commit)
        store.add(next_batch_df)
    assert store.fetches().count() == 3

    reopened_store = PageStore(spark, f"{any_store}/parsed")
    for _ in range(2):
        reopened_store.add(next_batch_df)
    assert_same_rows(
        extraction.describe_fetches(reopened_store.fetches()).select(
            "fetch_id", "run", "is_latest", "names"
        ),
        [
            (1, 1, False, "Old"),
            (2, 1, True, "New"),
            (3, 1, False, ""),
            (-70, 2, False, "Late"),
            (64, 2, True, "Newer"),
        ],
    )
    assert_same_rows(
        reopened_store.current().select("url", "header.team_name"),
        [("a", "New"), ("b", "Newer")],
    )


def test_layer_compaction_preserves_fetches_after_failed_commit(
    spark, pages_of, mounted, monkeypatch
):
    def fail_commit(version, note):
        raise InterruptedError

    def make_batch(run):
        return pages_of(
            make_team_fetch(10 * run, "always", f"Run {run}"),
            make_team_fetch(10 * run + 1, f"once {run}", "Once"),
        )

    store = PageStore(spark, f"{mounted}/parsed", buckets=2, max_layers=2)
    layers = []
    for run in range(1, 5):
        if run == 3:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(Version, "commit", fail_commit)
                store.add(make_batch(run))
            assert store.fetches().count() == 4 and not store.unused_folders()
        store.add(make_batch(run))
        layers.append(
            {path.rpartition("/")[0] for path in store.current().inputFiles()}
        )

    assert list(map(len, layers)) == [1, 2, 1, 2]
    assert (
        len(unused := set(store.unused_folders())) == 4
        and layers[1] < unused
        and not layers[3] & unused
    )
    expected_fetches = [
        (10 * run + offset, run) for run in range(1, 5) for offset in range(2)
    ]
    assert_same_rows(store.fetches().select("fetch_id", "run"), expected_fetches)
    assert_same_rows(store.current().select("fetch_id"), zip([11, 21, 31, 40, 41]))


def test_hot_url_does_not_skew_buckets_and_null_name_rows_keep_fields(
    spark, pages_of, out_dir
):
    html = handmade.render_list_page(
        [handmade.render_stats_row(None, ["7", "24"], "90'")]
    )
    store = PageStore(spark, out_dir)
    store.add(
        pages_of(
            *[
                handmade.make_fetch(i, f"u{max(i - 200, 0)}", html, "stats")
                for i in range(300)
            ]
        )
    )
    assert spark.read.parquet(f"{out_dir}/latest").count() == 100
    assert (
        collect_rows(store.fetches().select(F.inline("stats")))
        == [(None, ["7", "24"], "90'")] * 300
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_crawl_stages_return_same_rows_from_store_and_raw_pages(
    spark, request, data, tmp_path, out_dir
):
    data_dir = request.getfixturevalue(data)
    extraction.parse_new_fetches(spark, data_dir, out_dir)
    inputs = {
        name: read_rows(data_dir, name)
        for name in ("country_list", "league_docs", "team_docs")
    }
    no_pages_dir = handmade.write_tables(tmp_path / "in", site_pages=[], **inputs)
    for stage in (crawl.crawl_leagues, crawl.crawl_teams, crawl.crawl_team_details):
        assert (expected := collect_rows(stage(spark, data_dir)))
        assert_same_rows(
            stage(spark, no_pages_dir, page_store=f"{out_dir}/parsed_pages"), expected
        )


def test_stored_pages_are_not_shuffled_before_join(spark, odd_data, out_dir, settings):
    extraction.parse_new_fetches(spark, odd_data, out_dir)
    settings(LARGE_CLUSTER_CONF)
    teams_df = crawl.crawled_teams(
        read_table(spark, odd_data, "team_docs"),
        PageStore(spark, f"{out_dir}/parsed_pages"),
    )
    paths = list(get_plan_steps_above_scans(get_query_plan(teams_df), "parsed_pages_"))
    assert [
        re.search("Exchange|SortMergeJoin", " ".join(steps))[0] for steps in paths
    ] == ["SortMergeJoin"] * 3
    assert "MapInArrow" not in get_query_plan(teams_df)


def test_bucketed_join_avoids_skew_from_hot_and_null_keys(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    df = spark.range(30_000, numPartitions=12).withColumn("key", join_key)
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("double")
    )
    result = joins.join_bucketed(df, lookup_df, ["key"], hot_rows=1000)
    assert sorted(collect_rows(result)) == sorted(
        collect_rows(df.join(lookup_df, "key", "left").select(*result.columns))
    )
    assert (
        result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000 / 6
    )


def test_filter_by_ids_distinguishes_ids_in_same_bitmap_word(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]
    df = spark.range(1).select(
        F.explode(F.array(*[F.lit(value).cast("bigint") for value in ids])).alias("id")
    )
    for selected_ids in (ids[::2], ids[1::2]):
        assert_same_rows(
            joins.filter_by_ids(df, df.filter(df.id.isin(selected_ids)), "id"),
            zip(selected_ids),
        )
