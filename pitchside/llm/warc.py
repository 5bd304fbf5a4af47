"""Write pages to WARC archives, make archives seekable, and read their records.

An archive compressed as a single gzip stream can only be read sequentially, by one task. Normalisation decompresses
the stream once, recompresses each record as a separate gzip member, and lists the members in a sidecar index. Any
record, or any split of an archive, can then be read independently.

Tasks write to unique file names and report them in a stored manifest. Orphan files from failed or retried tasks are
not in any manifest, so they are never read. Spark has no source or sink for this format, so tasks open the files
through Arrow (``sources.task_files``).
"""

import base64
import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.llm.texts import slices_by_size, utf8_bytes
from pitchside.llm.warc_format import CorruptArchiveError, Record, read_stream
from pitchside.operators.dedup import dedup_first
from pitchside.operators.joins import skew_join
from pitchside.operators.reshape import union_all
from pitchside.sources.discovery import discover_files
from pitchside.sources.task_files import (
    create_file,
    resolve_executor_dir,
    open_file,
    require_supported_scheme,
)
from pitchside.workspace import measure, eager_shuffle_cleanup, store

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROWS_PER_BATCH = 256
_READ_BYTES_PER_BATCH = 2 * 1024 * 1024
_READ_BYTES_PER_TASK = 32 * 1024 * 1024
# Duplicate records are partitioned by size, which includes an estimate of each record's header bytes.
_COPIED_BYTES_PER_TASK = 64 * 1024 * 1024
_HEAD_BYTES = 512
_REPEATS_PER_RUN = 4096

_WRITTEN_SCHEMA = pa.schema({"archive": pa.string()})
_NORMALISED_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "sidecar": pa.string(),
        "n_records": pa.int64(),
        "damage": pa.string(),
    }
)
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(_INDEXED_FIELDS, pa.string()),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _unique_archive_path(folder: str, stem: str) -> str:
    """Return an archive path that is unique across tasks and task attempts."""
    return f"{folder}/{stem}-{uuid.uuid4().hex}.warc.gz"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _dedup_by_payload(pages: DataFrame) -> DataFrame:
    return dedup_first(pages, ["content"], [F.asc_nulls_last("page_id"), "url"])


def _find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return all pages except the first of each payload, numbering identical rows from 1 in ``repeat``.

    To avoid skew, identical rows are counted before the shuffle and their numbers are distributed in chunks.
    """
    row_count = F.col("tally")
    signed_counts = [
        pages.withColumn("tally", F.lit(1)),
        _dedup_by_payload(pages).withColumn("tally", F.lit(-1)),
    ]
    counts = (
        union_all(signed_counts)
        .groupBy(*pages.columns)
        .agg(F.sum(row_count).alias("tally"))
    )
    counts, metrics = measure(
        counts.filter(row_count > 0),
        size=F.sum(row_count * (_HEAD_BYTES + F.length("payload"))),
    )
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), row_count, F.lit(_REPEATS_PER_RUN)))
    )
    repartitioned = chunks.repartition(
        (metrics["size"] or 0) // _COPIED_BYTES_PER_TASK + 1
    )
    repeat_numbers = F.sequence(
        "first", F.least(F.col("first") + _REPEATS_PER_RUN - 1, row_count)
    )
    return repartitioned.select(
        *pages.columns, F.explode(repeat_numbers).alias("repeat")
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``size`` and ``sha1`` and a ``revisit`` flag, and empty the payload of revisits.

    The first page of each payload has ``repeat`` 0. Deduplication shuffles one page per payload from each task,
    however many duplicates the task holds.
    """
    hashes = {
        "content": F.unhex(F.sha2("payload", 256)),
        "sha1": F.unhex(F.sha1("payload")),
    }
    hashed = pages.withColumns(hashes | {"size": F.length("payload")})
    is_large = F.col("size") >= min_revisit_bytes
    flagged = hashed.withColumns(
        {
            "revisit": is_large,
            "payload": F.when(is_large, b"").otherwise(F.col("payload")),
        }
    )
    originals = _dedup_by_payload(hashed).withColumns(
        {"revisit": F.lit(False), "repeat": F.lit(0)}
    )
    return originals.unionByName(_find_duplicate_pages(store(flagged)))


def _build_page_record(page: dict, date: str, run: uuid.UUID) -> Record:
    """Build a page's WARC record. IDs are unique per ``run``; an original's ID is derived from its payload alone."""
    is_revisit = page["revisit"]
    original_id = uuid.uuid5(run, page["content"])
    record_id = (
        uuid.uuid5(
            original_id, f"{page['page_id']} {page['repeat']} ".encode() + page["url"]
        )
        if page["repeat"]
        else original_id
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{original_id.urn}>" if is_revisit else None,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return Record.of(fields, _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"])


def _write_streams(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    run: uuid.UUID,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        bytes(_build_page_record(page, date, run)) for page in _iter_rows(batches)
    )
    for first_record in records:
        archive = _unique_archive_path(folder, "pages")
        with create_file(archive) as file, gzip.GzipFile(
            "", "wb", zlib.Z_BEST_SPEED, file, mtime=0
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                if file.tell() >= limit:
                    break
        yield pa.record_batch([[archive]], schema=_WRITTEN_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    *,
    fetched_at: datetime | None = None,
    archive_bytes: int = 1024**3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``folder``, and return each new ``archive``.

    Each archive is a single gzip stream of at most roughly ``archive_bytes``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is stored as a response, and the others as
    revisits that refer to it. Null IDs sort last, and only one of several identical rows becomes the response.
    Records are dated ``fetched_at``, which defaults to the current time.

    Null HTML is written as an empty payload, and pages and URLs are never truncated. A null or empty URL is written
    as ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded. Empty input writes no
    files, and other columns are not read.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = resolve_executor_dir(pages.sparkSession, folder)
    write_partition = partial(
        _write_streams, folder=folder, date=date, run=uuid.uuid4(), limit=archive_bytes
    )
    projected = pages.select(
        F.col("page_id").cast("bigint"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        return store(
            _plan_records(projected, min_revisit_bytes).mapInArrow(
                write_partition, from_arrow_schema(_WRITTEN_SCHEMA)
            )
        )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a path or glob pattern in an ``archive`` column, without opening them."""
    return discover_files(spark, pattern).select(F.col("path").alias("archive"))


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    archive = _unique_archive_path(folder, source.rpartition("/")[2].partition(".")[0])
    result = {
        "source": source,
        "archive": archive,
        "sidecar": f"{archive}.index.jsonl",
        "n_records": 0,
    }
    with open_file(source) as source_file, create_file(
        result["sidecar"]
    ) as sidecar, create_file(archive) as output:
        is_gzipped = source_file.read_at(2, 0) == b"\x1f\x8b"
        source_file.seek(0)
        decompressed = (
            gzip.GzipFile("", "rb", fileobj=source_file)
            if is_gzipped
            else io.BufferedReader(source_file)
        )
        try:
            for record, fields in read_stream(decompressed):
                member = zlib.compress(bytes(record), compression_level, _GZIP_WBITS)
                entry = {"offset": output.tell(), "length": len(member)}
                entry |= {
                    name: fields.get(field) for name, field in _INDEXED_FIELDS.items()
                }
                output.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                result["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            result["damage"] = str(error)
    return result


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each ``archive`` to ``folder`` with one gzip member per record and a sidecar index.

    Returns one row per ``source`` with the new ``archive``, its ``sidecar`` and ``n_records``. The sidecar is a JSON
    Lines file with the offset, length, ID, type and URL of every record. Each source is streamed once, one record at
    a time, by a single task, and is not modified. It may be a single gzip stream, several streams, or uncompressed.
    Headers and blocks are preserved byte for byte. For a corrupt source, the records before the corruption are kept
    and the error is reported in ``damage``, which is null otherwise.

    Input paths are deduplicated, nulls are skipped, and other columns are not read.
    """
    folder = resolve_executor_dir(archives.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["archive"], folder, compression_level)],
                schema=_NORMALISED_SCHEMA,
            )

    sources = archives.select("archive").dropna().distinct()
    scheme_stats = (
        sources.groupBy(F.substring_index("archive", "/", 1))
        .agg(F.min("archive"), F.count("*"))
        .collect()
    )
    for _, sample_path, _ in scheme_stats:
        require_supported_scheme(sample_path)
    repartitioned = sources.repartitionByRange(
        max(1, sum(count for *_, count in scheme_stats)), "archive"
    )
    return store(
        repartitioned.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA)
        )
    )


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes as ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url``."""

    def read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with io.BufferedReader(open_file(row["sidecar"])) as sidecar:
                for lines in batched(sidecar, 16 * _ROWS_PER_BATCH):
                    entries = [
                        {"archive": row["archive"], **json.loads(line)}
                        for line in lines
                    ]
                    yield pa.RecordBatch.from_pylist(entries, schema=_INDEX_SCHEMA)

    return manifest.select("archive", "sidecar").mapInArrow(
        read_sidecars, from_arrow_schema(_INDEX_SCHEMA)
    )


def _parse_gzip_member(member: bytes) -> dict:
    ((record, fields),) = read_stream(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
    digest = _base32(hashlib.sha1(payload).digest())
    return {
        "fields": list(fields.items()),
        "payload": payload,
        "payload_digest": digest,
    }


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(
            batch["length"].to_numpy(), _READ_BYTES_PER_BATCH
        ):
            for archive, entries in groupby(
                batch[row_slice].to_pylist(), itemgetter("archive")
            ):
                with open_file(archive) as file:
                    records = [
                        entry
                        | _parse_gzip_member(
                            file.read_at(entry["length"], entry["offset"])
                        )
                        for entry in entries
                    ]
                yield pa.RecordBatch.from_pylist(records, schema=_RECORDS_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for any subset of an index. Large archives are split across tasks by offset.

    Returns ``archive``, ``offset``, the header ``fields`` keyed by lowercase name, the ``payload`` without its HTTP
    headers, and the payload's base32 SHA-1 as ``payload_digest``. Revisit records have an empty payload.
    """
    # Index entries are much smaller than their records, so Spark cannot infer the partition count from their size.
    entries = store(index.select("archive", "offset", "length"))
    partitions_by_size = (
        entries.agg(F.sum("length")).first()[0] or 0
    ) // _READ_BYTES_PER_TASK
    num_partitions = max(
        partitions_by_size, index.sparkSession.sparkContext.defaultParallelism
    )
    splits = entries.repartitionByRange(num_partitions, "archive", "offset")
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        _read_members, from_arrow_schema(_RECORDS_SCHEMA)
    )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_archives``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, and the page a revisit ``refers_to``.
    Size and digest are computed from the bytes read back. A revisit takes them from the response it refers to, or
    has nulls if that response is missing.
    """
    fields = F.col("fields")
    metadata = store(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = metadata.filter(F.col("record_type") == "response")
    revisits = metadata.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = skew_join(revisits, originals, ["response"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")
