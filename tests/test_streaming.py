"""Test that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitchside.streaming import fetches, records, results_sql, squads
from pitchside.streaming.sinks import MergedTable
from tests import handmade, plain
from tests.compare import assert_same_rows, read_rows, collect_rows, run_sql


def make_sql_reference(query):
    return lambda data_dir: collect_rows(run_sql(query, data_dir))


def counted_teams(data_dir):
    pages = [
        page
        for page in plain.get_successful_fetches(read_rows(data_dir, "site_pages"))
        if page["kind"] == "league"
    ]
    for url in {page["url"] for page in pages}:
        teams_per_fetch = [
            list(plain.teams_on(page["html"])) for page in pages if page["url"] == url
        ]
        distinct_teams = {team[1] for teams in teams_per_fetch for team in teams} - {
            None
        }
        last_fetched_at = max(
            page["fetched_at"] for page in pages if page["url"] == url
        )
        yield url, len(teams_per_fetch), teams_per_fetch.count([]), sum(
            map(len, teams_per_fetch)
        ), len(distinct_teams), last_fetched_at


STREAMING_JOBS = {
    records.stream_league_intake: (
        ["league_docs"],
        make_sql_reference(results_sql.FIRST_VALID_LEAGUES_SQL),
    ),
    records.stream_league_stats: (
        ["team_docs"],
        make_sql_reference(results_sql.RUNNING_LEAGUE_STATS_SQL),
    ),
    fetches.stream_team_counter: (["site_pages"], counted_teams),
    fetches.stream_crawl_health: (
        ["site_pages"],
        make_sql_reference(results_sql.HOURLY_FETCHES_SQL),
    ),
    squads.stream_squad_upsert: (
        ["squad_rows"],
        make_sql_reference(results_sql.CURRENT_SQUADS_SQL),
    ),
    squads.stream_squad_stats_join: (
        ["squad_rows", "stats_lists"],
        make_sql_reference(results_sql.JOINED_PLAYERS_SQL),
    ),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


def write_input_splits(source_dir, folder, tables, split_ids, num_splits=4):
    """Randomly split each table and write the splits listed in ``split_ids`` to ``folder``."""
    for table_name in tables:
        rows = read_rows(source_dir, table_name)
        random.Random(table_name).shuffle(rows)
        for split_id in split_ids:
            handmade.write_rows(
                Path(folder, f"{table_name}.parquet", f"{split_id}.parquet"),
                table_name,
                rows[split_id::num_splits],
            )
    return str(folder)


@parametrize_streaming_jobs
def test_single_batch_matches_reference(spark, any_data, job):
    assert_same_rows(job(spark, any_data), STREAMING_JOBS[job][1](any_data))


@parametrize_streaming_jobs
def test_out_of_order_batches_with_restarts_match_reference(
    spark, odd_data, tmp_path, out_dir, job
):
    tables, get_expected_rows = STREAMING_JOBS[job]
    for split_ids in ([0], [1, 2, 3], []):
        result_df = job(
            spark,
            write_input_splits(odd_data, tmp_path / "in", tables, split_ids),
            out_dir,
            files_per_batch=2,
        )
    assert_same_rows(result_df, get_expected_rows(odd_data))
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job",
    [
        records.stream_league_intake,
        fetches.stream_crawl_health,
        squads.stream_squad_upsert,
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, odd_data, tmp_path, out_dir, monkeypatch, job
):
    tables, get_expected_rows = STREAMING_JOBS[job]
    data_dir = write_input_splits(odd_data, tmp_path / "in", tables, range(4))
    original_write_batch = MergedTable.write_batch

    def write_then_fail(sink, batch_df, batch_id):
        original_write_batch(sink, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "write_batch", write_then_fail)
        job(spark, data_dir, out_dir, files_per_batch=1)
    assert_same_rows(job(spark, data_dir, out_dir), get_expected_rows(odd_data))


def test_squad_upsert_skips_stale_visits_and_duplicate_rows(spark, tmp_path, out_dir):
    def make_rows(team_url, visit_id, *positions):
        return [
            {
                "team_url": team_url,
                "visit_id": visit_id,
                "fetched_at": handmade.at(visit_id),
                "row_pos": pos,
            }
            for pos in positions
        ]

    batches = [
        make_rows("a", 5, 0, 0),
        make_rows("a", 2, 0, 1, 1)
        + make_rows("a", 5, 0, 1, 1)
        + make_rows("b", 3, 0)
        + make_rows("b", 4, 0),
    ]
    for batch_id, batch in enumerate(batches):
        handmade.write_rows(
            tmp_path / "squad_rows.parquet" / f"{batch_id}.parquet", "squad_rows", batch
        )
        squads.stream_squad_upsert(spark, str(tmp_path), out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/squads/version-*/shard=*").select(
        "team_url", "visit_id", "row_pos"
    )
    assert_same_rows(stored_df, [("a", 5, 0), ("a", 5, 1), ("b", 4, 0)])


def test_squad_upsert_reads_only_seasons_in_batch(
    spark, tmp_path, out_dir, monkeypatch
):
    def ingest_batch(visit_offset, *seasons):
        common_fields = {"fetched_at": handmade.at(visit_offset), "row_pos": 0}
        rows = [
            common_fields
            | {
                "team_url": handmade.team_path(1, season),
                "visit_id": visit_offset + season,
            }
            for season in seasons
        ]
        handmade.write_rows(
            tmp_path / "squad_rows.parquet" / f"{visit_offset}.parquet",
            "squad_rows",
            rows,
        )
        return squads.stream_squad_upsert(spark, str(tmp_path), out_dir)

    ingest_batch(0, 2021, 2022)
    [other_season_file] = Path(out_dir).glob("squads/*/shard=21/*.parquet")
    original_bytes = other_season_file.read_bytes()
    # Corrupt the file with null bytes so that any attempt to read it fails.
    other_season_file.write_bytes(bytes(len(original_bytes)))
    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "read", lambda sink: None)
        ingest_batch(100, 2022)
    other_season_file.write_bytes(original_bytes)
    assert_same_rows(ingest_batch(200).select("visit_id"), [(2021,), (2122,)])


def test_squad_upsert_works_without_aqe(spark, odd_data, settings):
    settings({"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"})
    assert_same_rows(
        squads.stream_squad_upsert(spark, odd_data),
        make_sql_reference(results_sql.CURRENT_SQUADS_SQL)(odd_data),
    )


def test_every_league_entry_is_counted_or_quarantined(spark, odd_data, out_dir):
    valid_count = (
        records.stream_league_intake(spark, odd_data, out_dir)
        .agg(F.sum("times_seen"))
        .first()[0]
    )
    invalid_count = (
        spark.read.parquet(f"{out_dir}/invalid_leagues/rows")
        .dropna(subset=["reason"])
        .count()
    )
    assert invalid_count and valid_count + invalid_count == sum(
        len(doc["leagues"] or []) for doc in read_rows(odd_data, "league_docs")
    )


def test_snapshot_supersedes_earlier_batches(spark, out_dir):
    def make_updates_df(batch_id):
        return spark.range(batch_id, batch_id + 2).withColumn("seen", F.lit(batch_id))

    sink = MergedTable.keyed(make_updates_df(0), out_dir, ["id"], snapshot_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        sink.write_batch(make_updates_df(batch_id), batch_id)
    assert_same_rows(sink.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert {Path(file).parent.parent.name[-1] for file in sink.read().inputFiles()} == {
        "3",
        "4",
    }


def test_snapshot_skips_unchanged_shards(spark, out_dir):
    def make_updates_df(batch_id, ids):
        return (
            spark.range(3)
            .filter(F.col("id").isin(ids))
            .withColumn("seen", F.lit(batch_id))
        )

    sink = replace(
        MergedTable.keyed(make_updates_df(0, []), out_dir, ["id"], snapshot_every=2),
        shard=F.col("id"),
    )
    for batch_id, ids in enumerate([[0, 1, 2], [1], [2]]):
        sink.write_batch(make_updates_df(batch_id, ids), batch_id)
    assert_same_rows(sink.read(), [(0, 0), (1, 1), (2, 2)])
    assert sorted(
        Path(file).parent.parent.name[-1] for file in sink.read().inputFiles()
    ) == ["0", "2", "2"]
