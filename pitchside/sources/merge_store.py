"""A keyed Parquet table with incremental upserts, whose cost scales with the updates rather than the table size.

Rows are partitioned by one key column, and each partition is bucketed by a hash of the full key, so skewed data does
not produce oversized buckets. A merge reads and rewrites only the buckets affected by its updates. Its commit (see
``versions``) records the latest directory of every bucket. A partition that outgrows its buckets is rebucketed, so it
is fully rewritten once each time it doubles in size.

A merge splits each bucket across tasks by row count, so a larger merge runs more tasks rather than larger ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside import schemas
from pitchside.functions.arrays import numeric_array_literal
from pitchside.operators.dedup import dedup_hot_keys
from pitchside.operators.joins import upsert
from pitchside.sources.documents import create_empty_df
from pitchside.sources.versions import Version

ROWS_PER_BUCKET = 100_000
ROWS_PER_TASK = 10_000


class Bucket(NamedTuple):
    """Metadata for bucket ``number`` of a ``partition``.

    ``among`` is the partition's bucket count, ``version`` the last version to write this bucket, and ``rows`` its
    row count.
    """

    partition: int
    number: int
    among: int
    version: str
    rows: int


def _get_buckets(version: Version) -> list[Bucket]:
    return [Bucket(*fields) for fields in version.note.get("buckets", [])]


@dataclass(frozen=True)
class MergeStore:
    """A table of ``schema`` stored in ``folder`` that keeps the latest row per ``key``, ordered by ``recency``.

    ``partition`` is a non-null, low-cardinality integer key column. ``bucket_rows`` and ``task_rows`` are approximate
    limits on the rows per bucket and per merge task; both may change between runs and do not affect the table's
    contents.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    recency: Sequence[str]
    partition: str
    bucket_rows: int = ROWS_PER_BUCKET
    task_rows: int = ROWS_PER_TASK

    def exists(self) -> bool:
        """Return whether any merge has been committed, even an empty one."""
        return Version.latest(self.spark, self.folder).number > 0

    def read(self) -> DataFrame:
        """Return all rows with the ``action`` the last merge applied to each. Supports partition pruning."""
        latest = Version.latest(self.spark, self.folder)
        action = F.when(
            F.col("version") == latest.note.get("version"), F.col("action")
        ).otherwise("kept")
        return self._scan(map(self._path, _get_buckets(latest))).select(
            *self.schema.names, action.alias("action")
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded buckets and aborted merges. Only older readers may still need them."""
        latest = Version.latest(self.spark, self.folder)
        return latest.unused(
            "version=*/*/bucket=*", map(self._path, _get_buckets(latest))
        )

    def merge(self, updates: DataFrame, even_if_older: bool = False) -> None:
        """Upsert ``updates``. Their keys are scanned first to find hot keys and the affected buckets."""
        latest = Version.latest(self.spark, self.folder)
        updates = updates.to(self.schema)
        existing_buckets = _get_buckets(latest)
        version_name = latest.new_name()
        source_df = dedup_hot_keys(updates, self.key, self.recency)
        bucket_counts, tasks_by_bucket = self._plan(existing_buckets, source_df)
        buckets = [
            bucket
            for bucket in existing_buckets
            if (bucket.partition, bucket.number) not in tasks_by_bucket
        ]
        if tasks_by_bucket:
            target_df = self._scan(
                map(self._path, set(existing_buckets) - set(buckets))
            ).select(*self.schema.names)
            bucket_col = self._bucket_number(bucket_counts)
            task_col = self._task_number(tasks_by_bucket)
            input_dfs = [
                df.withColumn("bucket", bucket_col).withColumn("_task", task_col)
                for df in (target_df, source_df)
            ]
            # Put the output partition columns first so the writer can reuse the merge's sort order.
            merge_key = list(
                dict.fromkeys([self.partition, "bucket", "_task", *self.key])
            )
            merged_df = upsert(
                *input_dfs,
                merge_key,
                self.recency,
                even_if_older,
                "_task",
                sum(tasks_by_bucket.values()),
            )
            written_counts = self._write(merged_df.drop("_task"), version_name)
            if not written_counts.keys() <= tasks_by_bucket.keys():
                raise RuntimeError(
                    "The updates changed while they were being merged. The store is as it was."
                )
            buckets += [
                Bucket(*bucket_id, bucket_counts[bucket_id[0]], version_name, row_count)
                for bucket_id, row_count in written_counts.items()
            ]
        latest.commit({"version": version_name, "buckets": sorted(buckets)})

    def _bucket_number(self, bucket_counts: dict[int, int]) -> Column:
        """Return each row's bucket number. Partitions missing from ``bucket_counts`` default to one bucket."""
        bucket_count_map = F.map_from_arrays(
            numeric_array_literal(bucket_counts, "bigint"),
            numeric_array_literal(bucket_counts.values(), "bigint"),
        )
        num_buckets = F.try_element_at(
            bucket_count_map, F.col(self.partition).cast("bigint")
        )
        return F.pmod(F.xxhash64(*self.key), F.coalesce(num_buckets, F.lit(1)))

    def _task_number(self, tasks_by_bucket: dict[tuple[int, int], int]) -> Column:
        """Return each row's task number, given the task count of each bucket. Requires the ``bucket`` column."""
        bucket_ids = numeric_array_literal(
            [f"{partition}/{number}" for partition, number in tasks_by_bucket], "string"
        )
        bucket_index = (
            F.array_position(
                bucket_ids, F.concat_ws("/", self.partition, "bucket")
            ).cast("int")
            - 1
        )
        task_offset = F.get(
            numeric_array_literal(
                accumulate(tasks_by_bucket.values(), initial=0), "int"
            ),
            bucket_index,
        )
        return task_offset + F.pmod(
            F.hash(*self.key),
            F.get(numeric_array_literal(tasks_by_bucket.values(), "int"), bucket_index),
        )

    def _plan(
        self, existing_buckets: Sequence[Bucket], updates: DataFrame
    ) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
        """Return the target bucket count per partition, and the task count per ``(partition, bucket)`` to write."""
        bucket_counts = {bucket.partition: bucket.among for bucket in existing_buckets}
        key_counts = defaultdict(int)
        row_counts = defaultdict(int)
        by_bucket = updates.groupBy(self.partition, self._bucket_number(bucket_counts))
        update_stats = by_bucket.agg(
            F.approx_count_distinct(F.xxhash64(*self.key)), F.count("*")
        ).collect()
        affected_buckets = {
            (partition, number) for partition, number, *_ in update_stats
        }
        existing_stats = [
            (bucket.partition, bucket.number, bucket.rows, bucket.rows)
            for bucket in existing_buckets
        ]
        for partition, _, num_keys, num_rows in (*existing_stats, *update_stats):
            key_counts[partition] += num_keys
            row_counts[partition] += num_rows
        if None in row_counts:
            raise ValueError(f"An update has no {self.partition}.")
        for partition in {partition for partition, _ in affected_buckets}:
            num_buckets = 2 ** (key_counts[partition] // self.bucket_rows).bit_length()
            if num_buckets > bucket_counts.get(partition, 0):
                bucket_counts[partition] = num_buckets
                affected_buckets |= {
                    (partition, number) for number in range(num_buckets)
                }
        tasks_by_bucket = {
            bucket_id: math.ceil(
                row_counts[bucket_id[0]] / bucket_counts[bucket_id[0]] / self.task_rows
            )
            for bucket_id in sorted(affected_buckets)
        }
        return bucket_counts, tasks_by_bucket

    def _write(
        self, merged_df: DataFrame, version_name: str
    ) -> dict[tuple[int, int], int]:
        """Write a version's buckets and return the row count of each."""
        merged_df.write.partitionBy(self.partition, "bucket").parquet(
            folder := f"{self.folder}/version={version_name}"
        )
        counts_df = self._scan([folder]).groupBy(self.partition, "bucket").count()
        return {
            (partition, number): row_count
            for partition, number, row_count in counts_df.collect()
        }

    def _path(self, bucket: Bucket) -> str:
        return f"{self.folder}/version={bucket.version}/{self.partition}={bucket.partition}/bucket={bucket.number}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        metadata_fields = schemas.record(
            action=schemas.STRING, version=schemas.STRING, bucket=schemas.LONG
        )
        schema = StructType([*self.schema, *metadata_fields])
        folders = sorted(folders)
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )
