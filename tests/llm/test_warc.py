import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchside.llm import queries, warc
from tests.compare import assert_same_rows, read_rows
from tests.llm.corpus import write_data_dir, create_test_df, generate_prose

# Synthetic pages. One payload mimics a WARC record boundary, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (7001, "https://a.example/", "<p>same</p>"),
    (7000, "https://b.example/ü x\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (7002, "", None),
    (7003, "https://c.example/", ""),
    *[(7004, "https://d.example/", "twice é😀")] * 2,
    *[(None, "https://e.example/", "no id")] * 2,
    (
        7004,
        "https://f.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (7005, "https://g.example/", generate_prose(1, 300_000)),
    (7006, "https://h.example/" + "é" * 1_000_000, "a URL of two megabytes"),
]


def read_gzip_members(path):
    """Return the decompressed bytes of each gzip member in a file, keyed by byte offset."""
    data, members = (remaining := Path(path).read_bytes()), {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        members[len(data) - len(remaining)] = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
    return members


def record(number, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  urn:n:{number}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_through_normalised_archives(spark, small_data, tmp_path):
    pages = [
        *[tuple(row.values()) for row in read_rows(small_data, "pages")],
        *EDGE_CASE_PAGES,
    ]
    expected = []
    responses = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        responses.setdefault(payload, page_id)
    output_dir = tmp_path / "out put"
    assert_same_rows(
        queries.page_archives(
            spark, write_data_dir(tmp_path, pages=pages), out_dir=f"file://{output_dir}"
        ),
        expected,
    )

    streams = [read_gzip_members(path) for path in output_dir.glob("streams/*")]
    seekable = {
        path: read_gzip_members(path) for path in output_dir.glob("seekable/*.warc.gz")
    }
    assert all(len(members) == 1 for members in streams) and sum(
        map(len, seekable.values())
    ) == len(pages)
    assert sorted(members[0] for members in streams) == sorted(
        b"".join(members.values()) for members in seekable.values()
    )
    for path, members in seekable.items():
        entries = [
            json.loads(line)
            for line in Path(f"{path}.index.jsonl").read_text().splitlines()
        ]
        assert [entry["offset"] for entry in entries] == list(members)
        assert all(
            f"WARC-Record-ID: {entry['record_id']}\r\n".encode()
            in members[entry["offset"]]
            for entry in entries
        )


def test_small_payloads_are_not_deduplicated_and_archives_are_split_by_size(
    spark, tmp_path
):
    pages = [
        *[(page_id, "u", generate_prose(page_id, 9000)) for page_id in range(20)],
        *EDGE_CASE_PAGES[:5],
    ]
    archives_df = warc.write_archives(
        create_test_df(spark, pages, "pages"),
        f"{tmp_path}/a",
        min_revisit_bytes=11,
        archive_bytes=50_000,
    )
    assert archives_df.count() > 5
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(archives_df, f"{tmp_path}/b"))
    ).collect()
    assert len({row.fields["warc-record-id"] for row in records}) == len(pages)
    payloads = [
        bytes(row.payload).decode()
        for row in records
        if row.fields["warc-type"] == "response"
    ]
    assert sorted(payloads) == sorted([html for _, _, html in pages[:21]] + ["", ""])


@pytest.mark.parametrize("page_id", [None, 1])
def test_heavily_duplicated_page_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, page_id
):
    monkeypatch.setattr(warc, "_REPEATS_PER_RUN", 50)
    monkeypatch.setattr(warc, "_COPIED_BYTES_PER_TASK", 200_000)
    pages = [(page_id, "u", "<p>same</p>")] * 3000 + [
        (page_id, f"u{i}", "<p>same</p>") for i in range(30)
    ]
    archives_df = warc.write_archives(
        create_test_df(spark, pages, "pages"), f"{tmp_path}/a"
    )
    normalised_df = warc.normalise_archives(archives_df, f"{tmp_path}/b")
    assert normalised_df.agg(F.max("n_records")).first()[0] < len(pages) / 4

    headers = [
        row.fields
        for row in warc.read_records(warc.read_index(normalised_df)).collect()
    ]
    (response,) = [fields for fields in headers if fields["warc-type"] == "response"]
    assert (
        len(headers)
        == len({fields["warc-record-id"] for fields in headers})
        == len(pages)
    )
    assert {fields.get("warc-refers-to") for fields in headers} == {
        None,
        response["warc-record-id"],
    }
    assert {fields["warc-payload-digest"] for fields in headers} == {
        f"sha1:{base64.b32encode(hashlib.sha1(b'<p>same</p>').digest()).decode()}"
    }


def test_viewfs_paths_are_resolved_for_writes_and_rejected_as_sources(
    spark, tmp_path, mounted
):
    assert (
        queries.page_archives(
            spark, write_data_dir(tmp_path, pages=EDGE_CASE_PAGES[:5]), out_dir=mounted
        ).count()
        == 5
    )
    with pytest.raises(ValueError, match="Tasks cannot open viewfs:"):
        warc.normalise_archives(
            warc.list_archives(spark, f"{mounted}/streams"), f"{tmp_path}/again"
        )


def test_normalises_third_party_and_corrupt_archives(spark, tmp_path):
    records = [
        record(number, generate_prose(number, 3000).encode()) for number in range(4)
    ]
    warc_bytes = b"".join(records)
    # The last five are corrupted on purpose.
    files = {
        "one stream.warc.gz": (gzip.compress(warc_bytes), 4, False),
        "members.warc.gz": (
            gzip.compress(warc_bytes[:77]) + gzip.compress(warc_bytes[77:]),
            4,
            False,
        ),
        "plain.warc": (warc_bytes, 4, False),
        "empty.warc.gz": (gzip.compress(b""), 0, False),
        "cut-stream.warc.gz": (gzip.compress(warc_bytes)[:-500], 3, True),
        "cut-record.warc.gz": (gzip.compress(warc_bytes[:-500]), 3, True),
        "junk.warc.gz": (gzip.compress(records[0] + b"junk\r\n" + records[1]), 1, True),
        "cut-header.warc": (records[0] + records[1][:25], 1, True),
        "endless-header.warc": (
            records[0] + b"WARC/1.1\r\n" + bytes(3_000_000),
            1,
            True,
        ),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _, _) in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    normalised_df = warc.normalise_archives(
        archives_df.union(archives_df).union(spark.range(1).select(F.lit(None))),
        f"{tmp_path}/out",
    )
    assert normalised_df.count() == len(files)
    for row in normalised_df.collect():
        content, n_records, is_corrupt = files[name := row.source.rpartition("/")[2]]
        assert (row.n_records, row.damage is not None) == (n_records, is_corrupt)
        assert (
            list(read_gzip_members(row.archive.removeprefix("file:")).values())
            == records[:n_records]
        )
        assert (tmp_path / "in" / name).read_bytes() == content

    last_records_df = warc.read_records(
        warc.read_index(normalised_df).filter(F.col("url") == "urn:n:3")
    )
    assert [bytes(row.payload) for row in last_records_df.collect()] == [
        generate_prose(3, 3000).encode()
    ] * 3
