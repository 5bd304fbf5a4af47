"""Where jobs keep intermediate results: the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchside.functions.columns import alias_columns
from pitchside.sources.storage import remove_at_exit, remove_temp_dir

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups limit the size of read batches when each row is a whole document.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "maxRecordsPerFile": "0",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks as threads of the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pitchside-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
            )
        shared_dir = _get_process_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss.

    The columns are re-aliased first to avoid ambiguous references when the result is joined back to ``df``.
    """
    get_shared_dir(df.sparkSession)
    return df.toDF(*df.columns).checkpoint()


def measure(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the given ``aggregates``, observed in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def write_compressed(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as compressed Parquet, one file per partition, and read it back. ``folder`` must not exist."""
    df.write.options(**_TABLE_OPTIONS).parquet(folder, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class ScratchTable:
    """A temporary Parquet table, exposed as ``rows``. Its directory is deleted on ``discard`` or application exit."""

    def __init__(self, df: DataFrame) -> None:
        self._folder = resolve_output_dir(df.sparkSession, None, "table")
        self.rows = write_compressed(df, self._folder)
        remove_at_exit(df.sparkSession, self._folder)

    def discard(self) -> None:
        remove_temp_dir(self.rows.sparkSession, self._folder)


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for large or wide rows: write a ``ScratchTable`` so that reads get column pruning."""
    return ScratchTable(df).rows


def store_bucketed(df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
    """Like ``store``, but bucketed by ``bucket_col`` so that a later join on that column avoids a shuffle."""
    spark = df.sparkSession
    table_dir = resolve_output_dir(df.sparkSession, None, "table")
    table_name = table_dir.rpartition("/")[2].replace("-", "_")
    df.write.options(path=table_dir, **_TABLE_OPTIONS).bucketBy(
        num_buckets, bucket_col
    ).saveAsTable(table_name, "parquet")
    remove_at_exit(spark, table_dir)
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved its catalog metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each query's shuffle files as soon as it finishes. Use for queries that persist their result."""
    return with_setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true")


def split_only_skewed_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Have AQE split a rebalanced partition only above the skew threshold, so that most keys stay in one partition."""
    skew_threshold = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    return with_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", skew_threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, and return their results in order.

    This overlaps the straggler tasks of one action with the work of the others. All actions
    finish before the first failure is raised.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
