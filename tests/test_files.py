"""Tests for feed file ingestion, exports and the CLI."""

import csv
import io
import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitchside import cli, workspace
from pitchside.entities.details import (
    get_current_teams,
    explode_team_details,
    get_latest_team_records,
)
from pitchside.operators.reshape import flatten
from pitchside.plans import cleaning, details, feeds, feeds_sql, squads, warehouse_sql
from pitchside.schemas import HEADER_FIELDS, LEAGUE_SEASON_KEY, TEAM_FIELDS
from pitchside.sources.documents import JSON_FEEDS
from pitchside.sources.tables import read_table
from tests import handmade, plain
from tests.compare import (
    assert_same_rows,
    read_json_lines,
    read_rows,
    collect_rows,
    run_sql,
)


def test_read_country_files_matches_csv_reader(spark, any_data):
    expected = []
    for file in read_rows(any_data, "feed_files"):
        if file["feed"] == "countries" and plain.strip(file["file_text"]):
            lines = io.StringIO(
                file["file_text"].removeprefix(handmade.BOM), newline=""
            )
            records = [[*record, ""] for record in csv.reader(lines) if record]
            expected += [
                (file["file_id"], plain.whole(country_id), name.strip() or None)
                for country_id, name, *_ in records[1:]
            ]
    assert_same_rows(feeds.read_country_files(spark, any_data), expected)


@pytest.fixture(scope="module")
def odd_deliveries_as_tables(spark, odd_data, tmp_path_factory):
    def iter_records(feed):
        valid_files_sql = f"({feeds_sql.FILE_STATES}) JOIN delivered_files USING (file_id, feed) WHERE state = 'ok'"
        query = f"SELECT file_text, epoch(delivered_at) FROM {valid_files_sql} AND feed = '{feed.name}' ORDER BY 2, file_id"
        for text, delivered_at in collect_rows(run_sql(query, odd_data)):
            document = json.loads(
                text,
                object_hook=lambda fields: {
                    name.lower(): value for name, value in fields.items()
                },
            )
            for record in document.values() if feed.keyed else document:
                yield {
                    "saved_at": datetime.fromtimestamp(delivered_at, UTC),
                    **(record or {}),
                }

    tables = {
        feed.table: [
            {"doc_id": n, **record} for n, record in enumerate(iter_records(feed))
        ]
        for feed in JSON_FEEDS
    }
    country_list = feeds.read_country_files(spark, odd_data).toArrow().to_pylist()
    return handmade.write_tables(
        tmp_path_factory.mktemp("delivered"), country_list=country_list, **tables
    )


def test_loading_delivered_files_matches_loading_equivalent_tables(
    spark, odd_data, odd_deliveries_as_tables
):
    expected = run_sql(warehouse_sql.LOAD_AUDIT_SQL, odd_deliveries_as_tables)
    assert_same_rows(
        feeds.load_delivered_files(spark, odd_data), collect_rows(expected)
    )


def get_expected_load_counts(run, outcome, data_dir):
    select_clause = (
        f"SELECT {run}, 'table', table_name, '{outcome}', loaded_rows, value_sum"
    )
    return collect_rows(
        run_sql(f"{select_clause} FROM ({warehouse_sql.LOAD_AUDIT_SQL})", data_dir)
    )


def test_guard_blocks_refresh_until_corrupt_files_are_removed(
    spark, odd_data, odd_deliveries_as_tables
):
    corrupt_files = collect_rows(run_sql(feeds_sql.CORRUPT_DELIVERIES, odd_data))
    assert {state for _, state in corrupt_files} == {"missing", "empty", "malformed"}
    expected = [
        (1, "file", str(file_id), state, None, None) for file_id, state in corrupt_files
    ]
    expected += get_expected_load_counts(
        1, "kept", odd_data
    ) + get_expected_load_counts(2, "replaced", odd_deliveries_as_tables)
    assert_same_rows(feeds.guard_warehouse_refresh(spark, odd_data), expected)


def test_guard_allows_both_refreshes_without_corrupt_files(spark, no_data):
    expected = get_expected_load_counts(
        1, "replaced", no_data
    ) + get_expected_load_counts(2, "replaced", no_data)
    assert_same_rows(feeds.guard_warehouse_refresh(spark, no_data), expected)


def test_malformed_files_are_quarantined(spark, odd_data, out_dir):
    feeds.read_team_files(spark, odd_data, out_dir)
    query = f"SELECT file_id, file_text FROM ({feeds_sql.FILE_STATES}) JOIN feed_files USING (file_id, feed)"
    malformed = collect_rows(
        run_sql(f"{query} WHERE feed = 'teams' AND state = 'malformed'", odd_data)
    )
    quarantined = {
        path.name: path.read_text("utf-8")
        for path in Path(out_dir, "malformed/teams").iterdir()
    }
    assert quarantined == {f"{file_id}.json": text for file_id, text in malformed}


def test_files_landed_by_previous_run_are_not_reread(
    spark, odd_data, tmp_path, out_dir
):
    feeds.read_country_files(spark, odd_data, out_dir)
    new_file = {
        "file_id": 999,
        "feed": "countries",
        "file_text": "country_id,country_name\n1,A",
    }
    rerun_df = feeds.read_country_files(
        spark, handmade.write_tables(tmp_path, feed_files=[new_file]), out_dir
    )
    assert collect_rows(rerun_df) == [(999, 1, "A")]


def test_exported_team_details_round_trip(spark, odd_data, out_dir):
    details.export_team_details(spark, odd_data, out_dir)
    columns = [
        *LEAGUE_SEASON_KEY,
        "saved_at",
        "saved_name",
        *HEADER_FIELDS,
        F.to_json(F.coalesce("players", F.array())),
    ]
    folders = (odd_data, f"{out_dir}/current")
    source_df, exported_df = (
        get_current_teams(read_table(spark, folder, "detail_docs")).select(*columns)
        for folder in folders
    )
    assert_same_rows(exported_df, collect_rows(source_df))
    for line in read_json_lines(f"{out_dir}/current/detail_docs.jsonl"):
        [(key, record)] = line.items()
        assert key == "{league_name}_{country_name}_{season}".format(**record)
        assert all(
            len(player) == 22 and {"height_CM", "PPG"} < set(player)
            for team in record["teams"]
            for player in team["players"]
            if player
        )


def test_export_without_teams_leaves_no_documents(spark, odd_data, no_data, out_dir):
    details.export_team_details(spark, no_data, out_dir)
    assert not Path(out_dir).exists()
    details.export_team_details(spark, odd_data, out_dir)
    assert details.export_team_details(spark, no_data, out_dir).isEmpty()
    assert read_json_lines(f"{out_dir}/current/detail_docs.jsonl") == []


def test_merge_is_idempotent(spark, odd_data, out_dir):
    details.upsert_team_details(spark, odd_data, out_dir)
    entries_df = explode_team_details(read_table(spark, odd_data, "detail_docs"))
    store = details.team_store(spark, out_dir)
    store.merge(
        get_latest_team_records(
            entries_df.filter(F.col("saved_at") >= details.UPDATES_SINCE)
        )
    )
    merged_df = store.read()
    row_json = F.to_json(F.struct(*get_latest_team_records(entries_df).columns))
    assert_same_rows(
        merged_df.select(row_json, "action"),
        collect_rows(
            get_latest_team_records(entries_df).select(row_json, F.lit("kept"))
        ),
    )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected/team_details")
    assert rejected_df.count() == entries_df.filter("reason IS NOT NULL").count() > 0


def test_valid_leagues_are_nested_under_parent_documents(spark, odd_data, out_dir):
    validation_results = sorted(
        cleaning.validate_league_docs(spark, odd_data, out_dir).collect()
    )
    valid_doc_ids = [
        doc["doc_id"]
        for doc in read_rows(odd_data, "league_docs")
        if None not in (doc["country_name"], doc["leagues"])
    ]
    expected = {
        doc_id: [
            row.league_url
            for row in validation_results
            if row.doc_id == doc_id and row.verdict == "kept"
        ]
        for doc_id in valid_doc_ids
    }
    written_docs = read_json_lines(f"{out_dir}/cleaned/league_docs.jsonl")
    assert {
        doc["doc_id"]: [league["league_url"] for league in doc["leagues"]]
        for doc in written_docs
    } == expected
    assert spark.read.parquet(f"{out_dir}/rejected/league_entries").count() == sum(
        row.verdict != "kept" for row in validation_results
    )


def test_cleaned_and_rejected_teams_reconcile_with_source(spark, odd_data, out_dir):
    valid_df = cleaning.clean_team_docs(spark, odd_data, out_dir)
    source_df, written_df = (
        read_table(spark, folder, "team_docs")
        for folder in (odd_data, f"{out_dir}/cleaned")
    )
    assert_same_rows(
        flatten(written_df, "teams").select("doc_id", "pos", *TEAM_FIELDS),
        collect_rows(valid_df.select("doc_id", "new_pos", *TEAM_FIELDS)),
    )
    assert written_df.filter(F.size("teams") == 0).isEmpty()
    assert (
        written_df.count()
        + spark.read.parquet(f"{out_dir}/rejected/team_records").count()
        == source_df.count()
    )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected/team_entries")
    assert valid_df.count() + rejected_df.count() == flatten(source_df, "teams").count()


def test_records_are_routed_to_one_directory_per_type(
    spark, odd_data, tmp_path, out_dir
):
    tables = {name: read_rows(odd_data, name) for name in ("league_docs", "team_docs")}
    audit_df = cleaning.route_records(
        spark, handmade.write_tables(tmp_path, **tables, detail_docs=[]), out_dir
    )
    written_rows = [
        (record_type, doc["doc_id"], len(doc[record_type]))
        for record_type in ("leagues", "teams")
        for doc in read_json_lines(f"{out_dir}/routed/{record_type}")
    ]
    assert_same_rows(
        audit_df.filter("passed").select("kind", "doc_id", "entries_out"), written_rows
    )
    assert not Path(out_dir, "routed/details").exists()


def test_large_league_season_is_split_into_multiple_records(spark, tmp_path, out_dir):
    data_dir = handmade.write_tables(
        tmp_path,
        team_docs=handmade.make_team_docs([(1, 2, 3, 4, 5)] * 150),
        squad_rows=[],
    )
    squads.nest_squads(spark, data_dir, out_dir)
    parts = sorted(
        read_json_lines(f"{out_dir}/squads.jsonl"), key=lambda record: record["part"]
    )
    assert [len(part["teams"]) for part in parts] == [64, 64, 22]
    teams = [
        (team["team_name"], team["players"]) for part in parts for team in part["teams"]
    ]
    assert teams == [(f"T{n}", []) for n in range(150)]


def test_zero_byte_files_are_read_as_empty_tables(spark, tmp_path):
    for name in (
        "country_list.csv",
        "league_docs.json",
        "team_docs.jsonl",
        "detail_docs.json",
    ):
        (tmp_path / name).touch()
        assert read_table(spark, str(tmp_path), name.partition(".")[0]).isEmpty()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="team_docs"):
        cleaning.type_team_metrics(spark, str(tmp_path))


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        workspace.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_must_be_configured_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)


def test_cli_forwards_options_to_job(spark, small_data, out_dir):
    cli.main(
        [
            "season_backfill_requests",
            "--data",
            small_data,
            "--seasons",
            "1999",
            "2001",
            "--save",
            out_dir,
        ]
    )
    assert {row.season for row in spark.read.parquet(out_dir).collect()} == {1999, 2001}
