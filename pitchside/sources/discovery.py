"""Input file discovery.

Spark's built-in file listing fails on a missing directory, and skips files that are empty or whose name starts with
a dot or an underscore. Delivered files must not be silently dropped, so this module lists directories itself.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.operators.reshape import union_all
from pitchside.sources.documents import create_empty_df
from pitchside.sources.storage import files_below, glob_paths
from pitchside.sources.task_files import get_direct_schemes, list_entries, scheme_of
from pitchside.workspace import materialize, measure

# Metadata files that Hadoop writes alongside the data: _SUCCESS markers and .crc checksums.
METADATA_FILE_PATTERN = r"/(_SUCCESS|\.[^/]+\.crc)\z"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_LISTING_BATCH_SIZE = 50_000
_LISTING_TASKS_PER_CORE = 4


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch([*zip(*chunk)], _LISTING_SCHEMA)
        for chunk in batched(entries, _LISTING_BATCH_SIZE)
    )


def _list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _to_record_batches(
            chain.from_iterable(map(list_entries, batch["path"].to_pylist()))
        )


def _list_files_on_executors(
    spark: SparkSession, roots: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the files at each depth, breadth-first. Directories are repartitioned at every level to avoid skew."""
    dirs_df = spark.createDataFrame(pa.table({"path": pa.array(roots, pa.string())}))
    num_dirs = len(roots)
    is_dir = F.col("size").isNull()
    max_tasks = spark.sparkContext.defaultParallelism * _LISTING_TASKS_PER_CORE
    while num_dirs:
        listing_df = dirs_df.repartition(min(num_dirs, max_tasks)).mapInArrow(
            _list_directories, from_arrow_schema(_LISTING_SCHEMA)
        )
        entries, metrics = measure(listing_df, folders=F.count_if(is_dir))
        dirs_df = entries.filter(is_dir).select("path")
        num_dirs = metrics["folders"]
        yield entries.filter(~is_dir)


def _list_files_via_hadoop(
    spark: SparkSession, roots: Sequence[str]
) -> Iterator[DataFrame]:
    """List files on storage only accessible via Hadoop's FileSystem API. The driver holds one batch of paths at a time."""
    for batch in _to_record_batches(
        chain.from_iterable(files_below(spark, root) for root in roots)
    ):
        yield materialize(spark.createDataFrame(pa.table(batch)))


def discover_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and modification time (``saved_at``) of files for a path or glob pattern.

    Returns an empty DataFrame if nothing matches. Only files matching ``METADATA_FILE_PATTERN`` are excluded.
    """
    roots = glob_paths(spark, pattern)
    has_direct_access = set(map(scheme_of, roots)) <= set(get_direct_schemes(spark))
    listings = (
        _list_files_on_executors if has_direct_access else _list_files_via_hadoop
    )(spark, roots)
    files = union_all(
        [create_empty_df(spark, from_arrow_schema(_LISTING_SCHEMA)), *listings]
    ).filter(~F.col("path").rlike(METADATA_FILE_PATTERN))
    return files.select(
        "path", "size", F.timestamp_millis("modified").alias("saved_at")
    )
