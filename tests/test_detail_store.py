"""Tests for incremental merges into the team details store."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.plans import details
from pitchside.schemas import LEAGUE_SEASON_KEY
from pitchside.sources.merge_store import MergeStore
from pitchside.sources.versions import Version
from tests import handmade, plain
from tests.compare import assert_same_rows, read_rows, collect_rows


def write_detail_docs(folder, *teams, season=2022):
    """Write a data directory with one document per (team name, minute) pair. The update cutoff is minute 240."""
    league_season = {"country_name": "Aland", "league_name": "North", "season": season}
    docs = [
        {
            "doc_id": minute,
            "saved_at": handmade.at(minute),
            **league_season,
            "teams": [{"team_name": name}],
        }
        for name, minute in teams
    ]
    return handmade.write_tables(folder, detail_docs=docs)


def test_upsert_preserves_existing_teams_after_interrupted_run(
    spark, tmp_path, out_dir, monkeypatch
):
    def run_upsert(*teams):
        merged_df = details.upsert_team_details(
            spark, write_detail_docs(tmp_path / f"in{len(teams)}", *teams), out_dir
        )
        return sorted(collect_rows(merged_df.select("team_name", "action", "doc_id")))

    def fail_after_partial_write(store, df, name):
        original_write(store, df.limit(1), name)
        raise InterruptedError

    first_batch = [("A", 1), ("B", 2), ("B", 300)]
    original_write = MergeStore._write
    assert run_upsert(*first_batch) == [("A", "kept", 1), ("B", "replaced", 300)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeStore, "_write", fail_after_partial_write)
        run_upsert(*first_batch)
    assert run_upsert(("C", 400), ("B", 3)) == [
        ("A", "kept", 1),
        ("B", "kept", 300),
        ("C", "inserted", 400),
    ]


def test_merge_does_not_read_or_rewrite_other_season_partitions(
    spark, tmp_path, out_dir
):
    for season in (2021, 2022):
        details.upsert_team_details(
            spark,
            write_detail_docs(
                tmp_path / str(season), ("A", 1), ("B", 2), season=season
            ),
            out_dir,
        )
    [other_season_file] = Path(out_dir).glob("team_details/*/season=2021/*/*.parquet")
    content = other_season_file.read_bytes()
    files_before = set(Path(out_dir, "team_details").rglob("*.parquet"))

    other_season_file.write_bytes(b"Made-up bytes, on which any reader fails.")
    details.upsert_team_details(
        spark, write_detail_docs(tmp_path / "later", ("B", 300)), out_dir
    )
    assert (
        details.team_store(spark, out_dir).read().filter("season = 2022").count() == 2
    )
    other_season_file.write_bytes(content)

    [new_file] = set(Path(out_dir, "team_details").rglob("*.parquet")) - files_before
    assert new_file.parent.parent.name == "season=2022"
    assert_same_rows(
        details.team_store(spark, out_dir)
        .read()
        .select("season", "team_name", "action"),
        [
            (2021, "A", "kept"),
            (2021, "B", "kept"),
            (2022, "A", "kept"),
            (2022, "B", "replaced"),
        ],
    )


@pytest.fixture
def numbers(spark, mounted):
    schema = StructType.fromDDL("id bigint, parity int, seen int")
    return MergeStore(
        spark,
        f"{mounted}/numbers",
        schema,
        ["parity", "id"],
        ["seen"],
        "parity",
        bucket_rows=100,
    )


def seen(spark, ids, seen_at):
    return spark.range(ids.start, ids.stop, ids.step).withColumns(
        {"parity": F.col("id") % 2, "seen": F.lit(seen_at)}
    )


def test_bucket_count_grows_with_store_and_single_row_update_rewrites_one_bucket(
    spark, numbers
):
    expected, files = {}, []
    for seen_at, ids in enumerate(
        [range(60), range(0, 1000, 2), range(30, 90), range(4, 5)]
    ):
        numbers.merge(seen(spark, ids, seen_at))
        expected |= dict.fromkeys(ids, seen_at)
        files.append(set(numbers.read().inputFiles()))
    assert_same_rows(numbers.read().select("id", "seen"), expected.items())
    assert list(map(len, files)) == [2, 9, 9, 9] and len(files[3] - files[2]) == 1

    replace(numbers, bucket_rows=10_000).merge(seen(spark, range(2, 6, 2), 3))
    assert_same_rows(
        numbers.read().filter("action != 'kept'").select("id", "action"),
        [(2, "replaced")],
    )


def test_unused_folders_lists_all_unreferenced_folders(spark, numbers):
    def get_active_folders():
        return {path.rpartition("/")[0] for path in numbers.read().inputFiles()}

    all_folders = set()
    assert numbers.unused_folders() == []
    for seen_at, ids in enumerate([range(500), range(4, 5), range(7, 9)]):
        numbers.merge(seen(spark, ids, seen_at))
        all_folders |= get_active_folders()
    assert (
        numbers.unused_folders() == sorted(all_folders - get_active_folders())
        and len(numbers.unused_folders()) == 3
    )


def test_nondeterministic_updates_fail_without_data_loss(spark, numbers, monkeypatch):
    numbers.merge(seen(spark, range(10), 0))
    original_plan = MergeStore._plan
    monkeypatch.setattr(
        MergeStore,
        "_plan",
        lambda store, stored, df: original_plan(store, stored, df.filter("id = 0")),
    )
    with pytest.raises(RuntimeError, match="updates changed"):
        numbers.merge(seen(spark, range(2), 1))
    assert_same_rows(
        numbers.read().select("id", "seen"), [(row_id, 0) for row_id in range(10)]
    )


def test_concurrent_commit_from_same_version_is_rejected(spark, any_store):
    first_writer, second_writer = (Version.latest(spark, any_store) for _ in range(2))
    first_writer.commit({"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.commit({"by": "other"})
    assert Version.latest(spark, any_store).note == {"by": "one"}


def reference_merge(data_dir):
    def build_merge_key(country, league, season, name):
        key = (plain.strip(country), plain.strip(league), season, plain.strip(name))
        return key if all(part not in (None, "") for part in key) else None

    def compute_squad_metrics(ages, market_values):
        valid_values = [
            value for value in market_values if value is not None and value == value
        ]
        return len(ages), sum(age is not None for age in ages), float(sum(valid_values))

    teams = {}
    for team in sorted(
        plain.entries(read_rows(data_dir, "detail_docs"), "teams"),
        key=lambda team: team["saved_at"],
    ):
        squad = [
            [(player or {}).get(name) for player in team["players"] or []]
            for name in ("age", "market_value")
        ]
        key = build_merge_key(
            *[team[name] for name in (*LEAGUE_SEASON_KEY, "team_name")]
        )
        teams[key] = (
            "kept",
            None,
            team["table_position"],
            *compute_squad_metrics(*squad),
        )

    existing_keys = set(teams)
    pages = read_rows(data_dir, "site_pages")
    crawled = {}
    crawl_targets = [
        [team[name] for name in ("team_url", *LEAGUE_SEASON_KEY)]
        for team in plain.entries(read_rows(data_dir, "team_docs"), "teams")
    ]
    for row in plain.crawl_details(crawl_targets, pages):
        crawled.setdefault(row[0], []).append(row)
    for url in [
        page["url"]
        for page in plain.get_successful_fetches(pages)
        if page["url"] in crawled
    ]:
        key, players = build_merge_key(*crawled[url][0][1:5]), [
            row for row in crawled[url] if row[8] is not None
        ]
        squad = [row[18] for row in players], [row[17] for row in players]
        teams[key] = (
            "replaced" if key in existing_keys else "inserted",
            url,
            crawled[url][0][5],
            *compute_squad_metrics(*squad),
        )
    return [(*key, *team) for key, team in teams.items() if key]


def test_merge_new_crawl_upserts_crawled_teams(spark, any_data):
    assert_same_rows(
        details.merge_new_crawl(spark, any_data), reference_merge(any_data)
    )


def test_repeated_or_empty_crawl_leaves_teams_unchanged(
    spark, odd_data, no_data, out_dir
):
    first_df, *rerun_dfs = (
        details.merge_new_crawl(spark, folder, out_dir)
        for folder in (odd_data, odd_data, no_data)
    )
    assert "replaced" in {row.action for row in first_df.collect()}
    for merged_df in rerun_dfs:
        assert_same_rows(
            merged_df.drop("action", "team_url"),
            collect_rows(first_df.drop("action", "team_url")),
        )


def get_max_rows_per_task(folder):
    """Return the most rows written by one task. Within a version, a task's files share the same part number."""
    rows_per_task = Counter()
    for path in Path(folder).glob("version=*/*/*/*.parquet"):
        rows_per_task[path.parents[2], path.name.split("-")[1]] += pq.read_metadata(
            path
        ).num_rows
    return max(rows_per_task.values())


def test_upsert_distributes_large_season_across_tasks(spark, tmp_path, out_dir):
    folder = write_detail_docs(
        tmp_path / "in",
        *[(f"T{i}", -i) for i in range(25_000)],
        ("T7", 300),
        ("New", 301),
    )
    merged_df = details.upsert_team_details(spark, folder, out_dir)
    assert_same_rows(
        merged_df.groupBy("action").count(),
        [("kept", 24_999), ("replaced", 1), ("inserted", 1)],
    )
    assert get_max_rows_per_task(f"{out_dir}/team_details") <= 10_000


def test_hot_key_does_not_increase_task_count(spark, numbers):
    store = replace(numbers, task_rows=20)
    store.merge(seen(spark, range(0, 60, 2), 0))
    hot_key_df = seen(spark, range(4, 5), 0).withColumn(
        "seen", F.explode(F.sequence(F.lit(1), F.lit(5000)))
    )
    store.merge(
        hot_key_df.union(hot_key_df)
        .union(seen(spark, range(6, 7), 1))
        .union(seen(spark, range(6, 7), 2))
    )
    assert_same_rows(
        store.read().select("id", "seen"),
        (dict.fromkeys(range(0, 60, 2), 0) | {4: 5000, 6: 2}).items(),
    )
    assert len(store.read().inputFiles()) == 2


def test_merge_new_crawl_distributes_large_season_across_tasks(
    spark, odd_data, tmp_path, out_dir
):
    folder = write_detail_docs(tmp_path / "in", *[(f"T{i}", i) for i in range(25_000)])
    handmade.write_tables(
        Path(folder),
        **{name: read_rows(odd_data, name) for name in ("team_docs", "site_pages")},
    )
    merged_df = details.merge_new_crawl(spark, folder, out_dir)
    assert_same_rows(merged_df, reference_merge(folder))
    assert not merged_df.filter("season = 2022 AND action = 'inserted'").isEmpty()
    assert get_max_rows_per_task(f"{out_dir}/team_details") <= 10_000
