"""Split files into byte ranges so that a file of any size can be read in parallel.

When tasks can access the storage directly (see ``task_files``), each reads its assigned ranges. Otherwise the bytes
are read through Spark's text source, which uses Spark's file systems, mount tables and credentials. That source can
split a file on any separator. Using ``}`` breaks even a single-line JSON file into small chunks, and adjacent chunks
are then concatenated back into ranges.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.operators.reshape import ensure_parallelism, union_all
from pitchside.sources.documents import create_empty_df
from pitchside.sources.storage import escape_glob
from pitchside.sources.task_files import is_directly_accessible, open_file
from pitchside.workspace import materialize, measure, store

# Ranges are distributed to tasks regardless of file, so aim for several per core, within these size limits.
_RANGES_PER_CORE = 8
MIN_RANGE_BYTES = 256 * 1024
MAX_RANGE_BYTES = 8 * 1024 * 1024
FILES_PER_SCAN = 50_000

# Spark's file sources skip files whose names match this pattern.
_HIDDEN_FILE_PATTERN = r"/([._][^/]*|[^/]*\._COPYING_)\z"
_SEPARATOR = b"}"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_UNSPLITTABLE_BYTES_RE = re.compile(rb"\\.|.[\x80-\xbf]", re.DOTALL)
_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "part": pa.int64(),
        "length": pa.int64(),
        "data": pa.binary(),
    }
)


def input_file_path() -> Column:
    """Return the decoded source file ``path`` of each row in a file scan."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def scan_files(
    files_df: DataFrame, scan: Callable[[list[str]], DataFrame], schema: StructType
) -> DataFrame:
    """Read only the listed files with ``scan``, ignoring others in the same directories, and store the result.

    Spark plans a scan from a file list on the driver, so paths are passed in batches of ``FILES_PER_SCAN``.
    """
    readable_df = (
        files_df.filter(
            (F.col("size") > 0) & ~F.col("path").rlike(_HIDDEN_FILE_PATTERN)
        )
        .select("path")
        .hint("rebalance")
    )
    escaped_paths = (escape_glob(row.path) for row in readable_df.toLocalIterator())
    batch_dfs = [
        store(scan(list(path_batch)))
        for path_batch in batched(escaped_paths, FILES_PER_SCAN)
    ]
    return union_all([create_empty_df(files_df.sparkSession, schema), *batch_dfs])


def _read_range_directly(path: str, start: int, end: int) -> bytes:
    """Read a byte range, advancing both boundaries to avoid splitting a UTF-8 character or a backslash escape."""
    if start == end:
        return b""
    with open_file(path) as file:
        aligned_start, aligned_end = (
            next(
                offset
                for offset in count(boundary)
                if not (
                    offset and _UNSPLITTABLE_BYTES_RE.match(file.read_at(2, offset - 1))
                )
            )
            for boundary in (start, end)
        )
        return file.read_at(aligned_end - aligned_start, aligned_start)


def _concat_chunks(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Append the separator to each chunk and concatenate adjacent chunks into segments numbered in read order."""
    part_numbers = count()
    for batch in batches:
        chunks = [chunk + _SEPARATOR for chunk in batch["piece"].to_pylist()]
        range_ids = np.cumsum(list(map(len, chunks))) // range_bytes
        group_keys = (
            batch["path"].dictionary_encode().indices.to_numpy(),
            batch["block"].to_numpy(),
            range_ids,
        )
        group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
        segments = [
            b"".join(chunks[start:end])
            for start, end in pairwise([*group_starts, len(chunks)])
        ]
        key_columns = [batch[name].take(group_starts) for name in ("path", "block")]
        yield pa.record_batch(
            [
                *key_columns,
                [next(part_numbers) for _ in segments],
                list(map(len, segments)),
                segments,
            ],
            _SEGMENT_SCHEMA,
        )


def _read_ranges_via_spark(
    files_df: DataFrame, range_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Read files through Spark's text source and return the range index and the range contents.

    The text source strips a byte-order mark (BOM) and does not report whether the file ended with a separator. Each of
    the four combinations gives a distinct difference between bytes read and file size, so both can be corrected.
    """

    def scan_segments(paths: list[str]) -> DataFrame:
        lines_df = files_df.sparkSession.read.text(
            paths, lineSep=_SEPARATOR.decode(), recursiveFileLookup=True
        )
        chunks_df = lines_df.select(
            input_file_path(),
            "_metadata.file_block_start",
            F.col("value").cast("binary"),
        )
        concat_chunks = partial(_concat_chunks, range_bytes=range_bytes)
        return chunks_df.toDF("path", "block", "piece").mapInArrow(
            concat_chunks, from_arrow_schema(_SEGMENT_SCHEMA)
        )

    # Prepend an empty placeholder segment to every file, where a stripped BOM can be restored.
    segment_key = ["path", "block", "part"]
    file_window = Window.partitionBy("path")
    is_placeholder = F.col("block") < 0
    placeholders_df = files_df.select(
        "path", F.lit(-1), F.lit(0), F.lit(0), F.lit(b"")
    ).toDF(*_SEGMENT_SCHEMA.names)
    segments_df = scan_files(
        files_df, scan_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    ).unionByName(placeholders_df)

    ordered_window = file_window.orderBy("block", "part")
    size_diff = F.sum("length").over(file_window) - F.col("size")
    repair_columns = {
        "number": F.row_number().over(ordered_window).cast("bigint") - 1,
        "lacks_mark": is_placeholder
        & size_diff.isin(-3, -2)
        & ~F.col("path").rlike(_HIDDEN_FILE_PATTERN),
        "overshoots": F.lead("part").over(ordered_window).isNull()
        & size_diff.isin(1, -2),
    }
    index_df = materialize(
        sort_merge_join(segments_df.drop("data"), files_df, "path").withColumns(
            repair_columns
        )
    )
    trimmed_data = F.when(
        F.col("overshoots"), F.substring("data", 1, F.length("data") - 1)
    ).otherwise(F.col("data"))
    repaired_data = (
        F.when(F.col("lacks_mark"), F.lit(_BYTE_ORDER_MARK))
        .otherwise(trimmed_data)
        .alias("data")
    )
    content_df = lookup(
        segments_df, index_df.select(*segment_key, *repair_columns), segment_key
    ).select("path", "number", repaired_data)
    return index_df.select(*files_df.columns, "number"), content_df


@dataclass(frozen=True)
class ByteRanges:
    """The byte ranges of a set of files. Every file has at least one range.

    ``index`` has the file columns plus each range's zero-based ``number``. A range never ends inside a UTF-8 character
    or with a backslash, unless its file does. ``divided`` is false only if no file has multiple ranges. ``content``
    holds the bytes of the ranges if they had to be read through Spark.
    """

    index: DataFrame
    divided: bool
    tasks: int
    content: DataFrame | None = None

    def map(
        self, func: Callable[[dict, bytes], Iterable[dict]], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each index row and its bytes, and return the resulting rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                data = (
                    row["data"]
                    if "data" in row
                    else _read_range_directly(row["path"], row["start"], row["end"])
                )
                yield pa.RecordBatch.from_pylist(list(func(row, data)), schema)

        if self.content is None:
            ranges_df = self.index.repartition(self.tasks)
        else:
            ranges_df = lookup(
                ensure_parallelism(self.content),
                self.index,
                ["path", "number"],
                "inner",
            )
        return ranges_df.mapInArrow(map_batches, from_arrow_schema(schema))


def split_into_byte_ranges(
    files_df: DataFrame, range_bytes: int | None = None
) -> ByteRanges:
    """Split files into byte ranges.

    ``files_df`` needs a fully qualified ``path`` (see ``qualify_path``) and a ``size``. Files with a null size are
    not opened.
    """
    spark = files_df.sparkSession
    inaccessible_count = F.count_if(~is_directly_accessible(spark))
    files_df, metrics = measure(
        files_df,
        total=F.sum("size"),
        largest=F.max("size"),
        beyond_tasks=inaccessible_count,
    )
    total_bytes = metrics["total"] or 0
    num_cores = spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        max(total_bytes // (num_cores * _RANGES_PER_CORE), MIN_RANGE_BYTES),
        MAX_RANGE_BYTES,
    )
    num_tasks = max(
        min(num_cores, total_bytes // range_bytes + 1),
        total_bytes // (MAX_RANGE_BYTES * _RANGES_PER_CORE),
    )
    if metrics["beyond_tasks"]:
        index_df, content_df = _read_ranges_via_spark(files_df, range_bytes)
        return ByteRanges(index_df, True, num_tasks, content_df)

    size = F.coalesce("size", F.lit(0))
    start = F.col("number") * range_bytes
    range_numbers = F.sequence(
        F.lit(0), F.greatest(F.ceil(size / range_bytes) - 1, F.lit(0))
    )
    numbered_df = files_df.withColumn("number", F.explode(range_numbers))
    index_df = numbered_df.withColumns(
        {"start": start, "end": F.least(start + range_bytes, size)}
    )
    return ByteRanges(index_df, (metrics["largest"] or 0) > range_bytes, num_tasks)
