"""Tests for discovering delivered files and keeping corrupt ones out of the warehouse. Corrupt inputs are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pitchside.plans import feeds, feeds_sql
from pitchside.sources import discovery, ranges
from pitchside.sources.discovery import discover_files
from pitchside.sources.handovers import read_latest_validation_results
from pitchside.sources.task_files import DIRECT_SCHEMES_CONF_KEY
from pitchside.sources.verdicts import InvalidFilesError
from tests.compare import assert_same_rows, assert_same_table, collect_rows, run_sql


def write_input_files(folder, file_contents):
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def get_states_by_file_name(spark, out_dir):
    return dict(
        read_latest_validation_results(spark, out_dir)
        .select(F.substring_index("path", "/inbox/", -1), "state")
        .collect()
    )


def test_discovers_all_files_except_success_markers_and_checksums(
    spark, tmp_path, any_store
):
    file_contents = {
        "a.json": "[]",
        "_b.json": "1",
        "zero": "",
        "x/.c": "22",
        "x/_y/z=1/d [1].json": "333",
    }
    write_input_files(
        tmp_path / "in", file_contents | {"x/_SUCCESS": "", ".gone.json.crc": "0"}
    )
    (tmp_path / "in/empty").mkdir()
    files_df = discover_files(spark, f"{any_store}/in").select(
        F.substring_index("path", "/in/", -1), "size"
    )
    assert dict(files_df.collect()) == {
        name: len(text) for name, text in file_contents.items()
    }
    counts = [
        discover_files(spark, f"{any_store}/in/{pattern}").count()
        for pattern in ("*.json", "zero", "empty", "no/*")
    ]
    assert counts == [2, 1, 0, 0]


def test_directory_listing_is_distributed_for_direct_access_schemes(
    spark, tmp_path, monkeypatch, settings
):
    write_input_files(
        tmp_path, {f"{folder}/{name}": "" for folder in range(9) for name in range(3)}
    )
    monkeypatch.delattr(discovery, "files_below")
    assert (
        discover_files(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .count()
        > 1
    )
    settings({DIRECT_SCHEMES_CONF_KEY: ""})
    with pytest.raises(NameError):
        discover_files(spark, str(tmp_path))


@pytest.mark.parametrize("inbox", ["", "/absent"])
def test_empty_or_missing_inbox_returns_no_rows(spark, tmp_path, inbox):
    assert feeds.split_handover_files(
        spark, "unused", inbox=f"{tmp_path}{inbox}"
    ).isEmpty()


def test_every_inbox_file_has_a_validation_result(spark, tmp_path, mounted, out_dir):
    file_contents = {
        "teams/_2024.json": '[{"season": 2024}]',
        "teams/may/b.json": "[",
        "details/c": "",
        "team/d.json": "[]",
    }
    write_input_files(tmp_path / "inbox", file_contents | {"leagues": "[]"})
    expected_states = {"teams/may/b.json": "malformed", "details/c": "empty"}
    expected_states |= dict.fromkeys(["team/d.json", "leagues"], "unassigned")

    records_df = feeds.split_handover_files(
        spark, "unused", out_dir, inbox=f"{tmp_path}/inbox/"
    )
    assert collect_rows(records_df.select("feed", "season")) == [("teams", 2024)]
    assert get_states_by_file_name(spark, out_dir) == expected_states | {
        "teams/_2024.json": "ok"
    }
    with pytest.raises(InvalidFilesError, match="teams/_2024.json: unreadable"):
        feeds.split_handover_files(spark, "unused", out_dir, inbox=f"{mounted}/inbox")
    assert get_states_by_file_name(spark, out_dir) == expected_states | {
        "teams/_2024.json": "unreadable"
    }


def test_files_are_landed_read_and_quarantined_through_spark(
    spark, odd_data, mounted, monkeypatch
):
    monkeypatch.setattr(ranges, "FILES_PER_SCAN", 6)
    assert_same_table(
        feeds.read_team_files(spark, odd_data, mounted),
        run_sql(feeds_sql.DELIVERED_TEAMS, odd_data),
    )
    countries_df = feeds.read_country_files(spark, odd_data, mounted)
    assert_same_rows(
        countries_df, collect_rows(feeds.read_country_files(spark, odd_data))
    )

    quarantined = {}
    for row in (
        spark.read.parquet(f"{mounted}/malformed/ranges").orderBy("number").collect()
    ):
        quarantined[row.path] = quarantined.get(row.path, "") + row.data.decode()
    query = f"SELECT file_text || chr(10) FROM ({feeds_sql.FILE_STATES}) JOIN feed_files USING (file_id, feed)"
    malformed = run_sql(
        f"{query} WHERE feed = 'teams' AND state = 'malformed'", odd_data
    )
    assert_same_rows(
        [(text,) for text in quarantined.values()], collect_rows(malformed)
    )


def test_large_file_is_split_across_tasks_when_read_through_spark(
    spark, tmp_path, mounted, settings
):
    records = [
        {"season": season, "teams": [{"team_name": "x" * 100}] * 5}
        for season in range(4000)
    ]
    write_input_files(tmp_path, {"inbox/teams/one_line.json": json.dumps(records)})
    settings({"spark.sql.files.maxPartitionBytes": "512k"})
    records_df = feeds.split_handover_files(
        spark, "unused", f"{mounted}/out", inbox=f"{mounted}/inbox"
    )
    assert_same_rows(
        records_df.select("record_pos", "season", "entries"),
        [(n, n, 5) for n in range(4000)],
    )
    assert (
        max(
            row_count
            for _, row_count in records_df.groupBy(F.input_file_name())
            .count()
            .collect()
        )
        < 1000
    )
