"""Write delivered content to files in a landing directory, and copy malformed files to quarantine."""

import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import sort_merge_join
from pitchside.sources.discovery import discover_files
from pitchside.sources.documents import COUNTRY_FEED
from pitchside.sources.ranges import split_into_byte_ranges
from pitchside.sources.storage import qualify_path
from pitchside.sources.task_files import (
    create_file,
    get_direct_schemes,
    open_file,
    scheme_of,
)
from pitchside.workspace import materialize

# Shard each feed's files across this many directories, since some file systems limit the entries per directory.
DIRS_PER_FEED = 16

_QUARANTINE_RANGE_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "path": pa.string(),
        "number": pa.int64(),
        "data": pa.binary(),
    }
)


def _write_text_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, text in zip(batch["path"].to_pylist(), batch["file_text"]):
            if text.is_valid:
                with create_file(path) as file:
                    file.write(text.as_buffer())
        yield batch.drop_columns("file_text")


def _land_files_via_spark(files: DataFrame, folder: str) -> DataFrame:
    """Write the files with Spark's text writer.

    The writer chooses the file names and appends a newline, so paths and sizes come from listing its output.
    """
    folder = f"{folder}/{uuid.uuid4().hex}"
    partition_columns = ["feed", "part", "file_id"]
    non_null_files = files.dropna(subset="file_text").withColumn(
        "part", F.pmod("file_id", F.lit(DIRS_PER_FEED))
    )
    non_null_files.select(*partition_columns, "file_text").write.partitionBy(
        *partition_columns
    ).text(folder)
    file_id = F.regexp_extract("path", r"/file_id=(-?\d+)/[^/]+\z", 1).cast("bigint")
    written_files = (
        discover_files(files.sparkSession, folder)
        .select(file_id, "path", "size")
        .toDF("file_id", "at", "size")
    )
    landed_files = sort_merge_join(
        files.drop("file_text", "size"), written_files, "file_id", "left"
    )
    return landed_files.withColumn("path", F.coalesce("at", "path")).drop("at")


def land_files(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write each ``file_text`` to a file in ``folder``, and return the other columns with its ``path`` and ``size``.

    If tasks can access ``folder`` directly, they write ``<feed>/<n>/<file_id>.json`` or ``.csv`` and return the file
    metadata, avoiding per-file listing and commit overhead. A null ``file_text`` produces no file and a null size.
    """
    folder = qualify_path(deliveries.sparkSession, folder)
    file_name = F.concat(
        "file_id", F.when(F.col("feed") == COUNTRY_FEED, ".csv").otherwise(".json")
    )
    path = F.concat_ws(
        "/", F.lit(folder), "feed", F.pmod("file_id", F.lit(DIRS_PER_FEED)), file_name
    )
    files = deliveries.withColumns(
        {"path": path, "size": F.octet_length("file_text").cast("bigint")}
    )
    if scheme_of(folder) not in get_direct_schemes(deliveries.sparkSession):
        return materialize(_land_files_via_spark(files, folder))
    return materialize(
        files.mapInArrow(_write_text_files, files.drop("file_text").schema)
    )


def quarantine_files(
    files: DataFrame, folder: str, all_directly_accessible: bool
) -> None:
    """Copy the file at each ``path`` to ``folder/<feed>``, preserving its file name.

    Spark's writers cannot write raw bytes to a file, so copying requires tasks to have direct access to ``folder`` and
    to every source file (``all_directly_accessible``). Otherwise, the bytes are appended to the Parquet table
    ``folder/ranges`` in a ``data`` column, keyed by ``path`` and range ``number``.
    """
    folder = qualify_path(files.sparkSession, folder)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed, path in zip(batch["feed"].to_pylist(), batch["path"].to_pylist()):
                with open_file(path) as source, create_file(
                    f"{folder}/{feed}/{path.rpartition('/')[2]}"
                ) as target:
                    shutil.copyfileobj(source, target)
            yield batch

    files = files.select("feed", "path", "size")
    if all_directly_accessible and scheme_of(folder) in get_direct_schemes(
        files.sparkSession
    ):
        files.mapInArrow(copy_files, files.schema).write.save(
            format="noop", mode="append"
        )
    else:
        byte_ranges = split_into_byte_ranges(files).map(
            lambda file_range, data: [file_range | {"data": data}],
            _QUARANTINE_RANGE_SCHEMA,
        )
        byte_ranges.write.parquet(f"{folder}/ranges/run={uuid.uuid4().hex}")
