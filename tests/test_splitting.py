"""Test whole-file JSON validation and splitting against a strict parser. The malformed inputs are synthetic."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchside.plans import feeds
from pitchside.sources.discovery import discover_files
from pitchside.sources.landing import DIRS_PER_FEED, land_files
from pitchside.sources.ranges import split_into_byte_ranges
from pitchside.sources.splitting import split_json_files
from pitchside.sources.tables import read_table
from tests import handmade
from tests.compare import assert_same_rows, read_json_lines, read_rows, collect_rows

SPECIAL_CHAR_STRINGS = [
    "a",
    'q"],[',
    "\\",
    "\\\\",
    '\\"',
    "}{,:",
    "é😀\n",
    "\N{LINE SEPARATOR}",
]
DECEPTIVE_JSON_TEXTS = [
    '[]],"x":[',
    '[{}]],"end":1} junk',
    '[]],"items":[[]',
    "[NaN]",
    "[-Infinity]",
    '{"a":NaN}',
    '[{"a":[1e]}]',
]
MALFORMED_JSON_TEXTS = [
    "[1,]",
    "[,1]",
    "[1}",
    "{1:2}",
    '{"a"}',
    '{"a":1,}',
    '["a]',
    "[01]",
    '["\t"]',
    "]",
    ",",
    "[] ,",
    "x []",
    "1",
]
BLANK_EDGE_CASES = [
    "",
    " \n" * 20,
    "\xa0" * 20,
    " " * 40 + "x",
    handmade.BOM + "[]",
    " [ \n ] ",
    "{ }",
]
BOM_EDGE_CASES = [handmade.BOM, handmade.BOM + "{}", "[{}" + handmade.BOM + "]"]


def parse_records_strictly(file):
    """Return the file's (key, record) pairs, or None if the file is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(file["file_text"] or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if file["feed"] == "details":
        return list(document.items()) if isinstance(document, dict) else None
    return (
        [(None, record) for record in document] if isinstance(document, list) else None
    )


def make_edge_case_files():
    rng = random.Random(1)
    records = [
        {
            rng.choice(SPECIAL_CHAR_STRINGS): rng.choices(SPECIAL_CHAR_STRINGS, k=2),
            "teams": [{"x": 1.5}] * n,
        }
        for n in range(4)
    ] + [None]
    records_by_key = dict(zip(SPECIAL_CHAR_STRINGS, records))
    valid_texts = [
        json.dumps(document, indent=indent, ensure_ascii=not indent)
        for document in (records, records_by_key)
        for indent in (None, 2)
    ]
    corrupted_texts = [
        text[:pos] + text[pos + 1 :]
        for text in valid_texts[::2]
        for pos in rng.sample(range(len(text)), 12)
    ]
    texts = [
        *valid_texts,
        *corrupted_texts,
        *[text + " 1" for text in valid_texts],
        *DECEPTIVE_JSON_TEXTS,
        *MALFORMED_JSON_TEXTS,
        "][",
        "}}",
        *BLANK_EDGE_CASES,
    ]
    texts += [*BOM_EDGE_CASES, None]
    files = [
        {"feed": feed, "file_text": text}
        for feed in ("teams", "details")
        for text in texts
    ]
    return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]


def get_expected_state(file):
    if file["file_text"] is None:
        return "missing"
    return (
        "ok"
        if parse_records_strictly(file) is not None
        else "malformed" if file["file_text"].strip() else "empty"
    )


def assert_split_matches_strict_parser(split_result, files):
    actual = collect_rows(
        split_result.records.select(
            "file_id", "record_pos", "league_key", "record_text"
        )
    )
    assert not any("\n" in text for *_, text in actual)
    expected = {file["file_id"]: parse_records_strictly(file) for file in files}
    assert_same_rows(
        [(*key_fields, json.loads(text)) for *key_fields, text in actual],
        [
            (file_id, pos, *record)
            for file_id, records in expected.items()
            for pos, record in enumerate(records or [])
        ],
    )
    record_counts = {
        file_id: len(records)
        for file_id, records in expected.items()
        if records is not None
    }
    assert_same_rows(
        split_result.verdicts.select("file_id", "state", "records"),
        [
            (
                file["file_id"],
                get_expected_state(file),
                record_counts.get(file["file_id"]),
            )
            for file in files
        ],
    )


def test_audit_matches_strict_parser(spark, tmp_path):
    def get_expected_audit_result(file):
        if (records := parse_records_strictly(file)) is None:
            return get_expected_state(file), None, None
        return (
            "ok",
            len(records),
            sum(len((record or {}).get("teams", [])) for _, record in records),
        )

    audit_df = feeds.audit_feed_files(
        spark, handmade.write_tables(tmp_path, feed_files=make_edge_case_files())
    )
    assert_same_rows(
        audit_df,
        [
            (file["file_id"], file["feed"], *get_expected_audit_result(file))
            for file in make_edge_case_files()
        ],
    )


@pytest.mark.parametrize("range_bytes", [3, 50, None])
def test_split_handles_arbitrary_byte_range_boundaries(spark, tmp_path, range_bytes):
    deliveries_df = read_table(
        spark,
        handmade.write_tables(tmp_path, feed_files=make_edge_case_files()),
        "feed_files",
    )
    files_df = land_files(deliveries_df, f"{tmp_path}/landing").withColumn(
        "keyed", F.col("feed") == "details"
    )
    assert len(
        [path for path in tmp_path.glob("landing/*/**") if path.is_dir()]
    ) == 2 * (DIRS_PER_FEED + 1)
    assert_split_matches_strict_parser(
        split_json_files(files_df, range_bytes), make_edge_case_files()
    )


@pytest.mark.parametrize(("split_bytes", "range_bytes"), [(90, 3), (2**20, None)])
def test_byte_ranges_read_by_spark_match_file_contents(
    spark, tmp_path, mounted, settings, split_bytes, range_bytes
):
    files = [file for file in make_edge_case_files() if file["file_text"] is not None]
    for file in files:
        (tmp_path / f"{file['file_id']} {file['feed']} [a+b] 100%.json").write_bytes(
            file["file_text"].encode()
        )
    file_id = F.regexp_extract("path", r"/(\d+) ", 1).cast("bigint")
    files_df = discover_files(spark, mounted).withColumns(
        {"file_id": file_id, "keyed": F.col("path").rlike(" details ")}
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
    )
    ranges = split_into_byte_ranges(files_df, range_bytes)
    settings({"spark.sql.files.maxPartitionBytes": 2**20})

    content_by_file_id = defaultdict(bytes)
    for row in (
        ranges.index.join(ranges.content, ["path", "number"])
        .orderBy("number")
        .collect()
    ):
        content_by_file_id[row.file_id] += row.data
    assert content_by_file_id == {
        file["file_id"]: file["file_text"].encode() for file in files
    }
    assert_split_matches_strict_parser(split_json_files(files_df, range_bytes), files)


@pytest.mark.parametrize("range_bytes", [4, None])
def test_validation_reports_failure_reason(spark, tmp_path, range_bytes):
    expected_errors = {
        '[{"a": 1}, {"a": [': "cut off",
        '[{"a": "b}]': "cut off",
        '[{}, {}, {"a" 1}, {,}]': "record 2 is not valid JSON",
        '{"a": {}}': "not a single JSON array",
        "[{}] [{}]": "not a single JSON array",
        "[{}]": None,
    }
    for index, text in enumerate(expected_errors):
        (tmp_path / str(index)).write_text(text)
    validation_df = split_json_files(
        discover_files(spark, str(tmp_path)).withColumn("keyed", F.lit(False)),
        range_bytes,
    ).verdicts
    assert [row.fault for row in validation_df.orderBy("path").collect()] == list(
        expected_errors.values()
    )


def test_file_truncated_after_listing_is_unreadable(spark, tmp_path):
    (tmp_path / "teams.json").write_text("[{}]" + " " * 50)
    files_df = discover_files(spark, str(tmp_path)).withColumn("keyed", F.lit(False))
    (tmp_path / "teams.json").write_text("[{}]")
    assert collect_rows(split_json_files(files_df, 10).verdicts.select("state")) == [
        ("unreadable",)
    ]


def test_handover_files_convert_to_json_lines_preserving_all_fields(
    spark, any_data, out_dir
):
    expected_rows, expected_lines = [], {}
    for file in read_rows(any_data, "delivered_files"):
        for pos, (key, record) in enumerate(
            file["feed"] != "countries" and parse_records_strictly(file) or []
        ):
            fields = record or {}
            entries = (
                fields.get("leagues" if file["feed"] == "leagues" else "teams") or []
            )
            player_count = sum(
                len((team or {}).get("players") or []) for team in entries
            )
            league_values = [
                fields.get(name) for name in ("country_name", "league_name", "season")
            ]
            expected_rows.append(
                (
                    file["file_id"],
                    file["feed"],
                    pos,
                    key,
                    *league_values,
                    len(entries),
                    player_count,
                )
            )
            expected_lines[file["file_id"], pos] = {
                "file_id": file["file_id"],
                "record_pos": pos,
                "league_key": key,
                "record": record,
            }
    assert_same_rows(
        feeds.split_handover_files(spark, any_data, out_dir), expected_rows
    )
    written_lines = [
        line
        for partition_dir in Path(out_dir, "record_lines").glob("feed=*")
        for line in read_json_lines(partition_dir)
    ]
    assert {
        (line["file_id"], line["record_pos"]): line for line in written_lines
    } == expected_lines


def test_large_file_is_split_across_tasks_and_overwrites_previous_output(
    spark, odd_data, tmp_path, out_dir
):
    feeds.split_handover_files(spark, odd_data, out_dir)
    text = json.dumps(
        [
            {"season": season, "teams": [{"team_name": "x" * 100}] * 5}
            for season in range(4000)
        ],
        indent=1,
    )
    (tmp_path / "inbox/teams").mkdir(parents=True)
    (tmp_path / "inbox/teams/main.json").write_text(text)
    (tmp_path / "inbox/teams/stopped.json").write_text(text[:-1])
    result_df = feeds.split_handover_files(
        spark, "unused", out_dir, inbox=f"{tmp_path}/inbox"
    )
    assert_same_rows(
        result_df.select("file_id", "record_pos", "season", "entries"),
        [(0, n, n, 5) for n in range(4000)],
    )
    assert len(result_df.inputFiles()) > 1
    assert Path(out_dir, "malformed/teams/stopped.json").read_text() == text[:-1]
