"""Exactly-once streaming sinks, and a runner that processes all available data."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from pitchside.operators.dedup import dedup_latest
from pitchside.sources.documents import create_empty_df, scan_or_empty
from pitchside.sources.storage import (
    list_committed_versions,
    glob_paths,
    get_version_dir,
)

SNAPSHOT_INTERVAL = 20

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class AppendSink:
    """A sink that appends each row of the ``rows`` stream exactly once to a Parquet table in ``folder``."""

    rows: DataFrame
    folder: str

    def writer(self) -> DataStreamWriter:
        options = {
            "path": f"{self.folder}/rows",
            "checkpointLocation": f"{self.folder}/progress",
        }
        return self.rows.writeStream.format("parquet").options(**options)

    def read(self) -> DataFrame:
        return scan_or_empty(
            self.rows.sparkSession, f"{self.folder}/rows", "parquet", self.rows.schema
        )


@dataclass(frozen=True)
class MergedTable:
    """A sink that upserts the ``changes`` stream into a merge-on-read Parquet table in ``folder``.

    Each micro-batch writes its changes to its own directory, so write cost scales with batch size and replays are
    idempotent. ``merge`` reduces the rows of several batches to the current ones. It runs on read, and every
    ``snapshot_every`` batches to compact the table into a full snapshot that supersedes earlier directories. If stored
    rows can take precedence over incoming ones, ``winners`` selects the rows to write from the stored rows and a batch.

    ``shard`` partitions the table by a small integer that must be equal for all rows with the same key. A batch then
    reads only the shards it has rows for, and a snapshot skips unchanged shards.
    """

    changes: DataFrame
    folder: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_INTERVAL
    winners: Callable[[DataFrame, DataFrame], DataFrame] = (
        lambda stored_df, batch_df: batch_df
    )
    shard: Column | None = None

    @classmethod
    def keyed(
        cls,
        updates_df: DataFrame,
        folder: str,
        key_cols: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> Self:
        """Create a sink for a streaming aggregation that keeps the row from the latest batch for each key."""
        return cls(
            updates_df,
            folder,
            lambda df: dedup_latest(df, key_cols, ["batch_id"]),
            snapshot_every,
        )

    def _folders(
        self, spark: SparkSession, before: float = float("inf")
    ) -> dict[int, list[str]]:
        """Return each shard's committed batch directories, starting from its latest snapshot."""
        committed_ids = set(list_committed_versions(spark, self.folder))
        dirs_by_shard = defaultdict(list)
        for path in sorted(glob_paths(spark, f"{self.folder}/version-*/shard=*")):
            batch_id, shard_id = map(
                int, path.rpartition("/version-")[2].split("/shard=")
            )
            if batch_id in committed_ids and batch_id < before:
                dirs_by_shard[shard_id] = (
                    [*dirs_by_shard[shard_id], path]
                    if batch_id % self.snapshot_every
                    else [path]
                )
        return dirs_by_shard

    def _scan(
        self, spark: SparkSession, dirs_per_shard: Iterable[list[str]]
    ) -> DataFrame:
        schema = StructType([*self.changes.schema, StructField("batch_id", LongType())])
        paths = [path for shard_dirs in dirs_per_shard for path in shard_dirs]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, batch_id_col, shard_col, affected_shards = (
            batch_df.sparkSession,
            F.lit(batch_id).cast("bigint"),
            F.lit(0),
            {0},
        )
        dirs_by_shard = self._folders(spark, before=batch_id)
        is_snapshot = batch_id % self.snapshot_every == 0
        if self.shard is not None:
            shard_col, affected_shards = self.shard, set(
                dirs_by_shard and batch_df.agg(F.collect_set(self.shard)).first()[0]
            )
        if is_snapshot:
            affected_shards |= {
                shard_id
                for shard_id, shard_dirs in dirs_by_shard.items()
                if len(shard_dirs) > 1
            }
        stored_df = self._scan(
            spark, [dirs_by_shard[shard_id] for shard_id in affected_shards]
        )
        incoming_df = batch_df.withColumn("batch_id", batch_id_col)
        output_df = (
            self.merge(stored_df.unionByName(incoming_df))
            if is_snapshot
            else self.winners(stored_df, incoming_df)
        )
        sharded_df = output_df.withColumns(
            {"batch_id": batch_id_col, "shard": shard_col}
        )
        sharded_df.write.option("partitionOverwriteMode", "static").parquet(
            get_version_dir(self.folder, batch_id), "overwrite", "shard"
        )

    def writer(self) -> DataStreamWriter:
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def read(self) -> DataFrame:
        spark = self.changes.sparkSession
        return self.merge(self._scan(spark, self._folders(spark).values())).select(
            *self.changes.columns
        )


def run_available_now(spark: SparkSession, *sinks: AppendSink | MergedTable) -> None:
    """Run the streaming queries of ``sinks`` concurrently until each has processed all available data.

    State may exceed the JVM heap, so RocksDB is used unless the session already configures a state store provider.
    """
    with ExitStack() as stack:
        if spark.conf.get(_STATE_STORE_CONF_KEY, None) is None:
            spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
            stack.callback(spark.conf.unset, _STATE_STORE_CONF_KEY)
        queries = []
        for sink in sinks:
            queries.append(sink.writer().trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
