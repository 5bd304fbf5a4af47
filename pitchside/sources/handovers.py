"""Batch ingestion of a crawl's files. Every file is validated before it is processed."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.functions.columns import alias_columns
from pitchside.operators.joins import lookup
from pitchside.operators.ordering import assign_ids
from pitchside.operators.reshape import union_all
from pitchside.sources.discovery import discover_files
from pitchside.sources.documents import COUNTRY_FEED, JSON_FEEDS, Feed, scan_country_csv
from pitchside.sources.landing import quarantine_files
from pitchside.sources.ranges import scan_files, input_file_path
from pitchside.sources.splitting import split_json_files
from pitchside.sources.storage import escape_glob, qualify_path
from pitchside.sources.tables import to_records_table
from pitchside.sources.task_files import is_directly_accessible
from pitchside.sources.verdicts import INVALID_STATES, MALFORMED, OK, UNASSIGNED
from pitchside.sources.versions import Version
from pitchside.workspace import run_concurrently

log = logging.getLogger(__name__)

ALL_FEEDS = (COUNTRY_FEED, *[feed.name for feed in JSON_FEEDS])

_COUNTRY_SCAN_SCHEMA = schemas.record(
    path=schemas.STRING, country_id=schemas.LONG, country_name=schemas.STRING
)


def list_inbox_files(spark: SparkSession, inbox: str) -> DataFrame:
    """List all files under ``inbox``, which need not exist, and assign each a ``file_id`` in path order.

    ``feed`` is the file's top-level directory, or null if that is not a known feed.
    """
    inbox = qualify_path(spark, inbox)
    top_level_dir = F.regexp_extract(
        F.substr("path", F.lit(len(inbox) + 2)), r"\A([^/]*)/", 1
    )
    files = discover_files(spark, escape_glob(inbox)).withColumnRenamed(
        "saved_at", "delivered_at"
    )
    return assign_ids(
        files.withColumn("feed", F.when(top_level_dir.isin(*ALL_FEEDS), top_level_dir)),
        ["path"],
        "file_id",
    )


def scan_countries(files: DataFrame) -> DataFrame:
    """Read the given country CSV files and tag each row with its source ``file_id``."""
    spark = files.sparkSession
    countries = scan_files(
        files,
        lambda paths: scan_country_csv(spark, paths, input_file_path().alias("path")),
        _COUNTRY_SCAN_SCHEMA,
    )
    return lookup(countries, files.select("path", "file_id"), ["path"]).select(
        "file_id", "country_id", "country_name"
    )


def read_latest_validation_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the file validation results of the latest batch ingested into ``out_dir``."""
    latest_version = Version.latest(spark, f"{out_dir}/file_verdicts")
    if not latest_version.number:
        raise FileNotFoundError(f"No files have been judged in {out_dir}")
    return spark.read.parquet(
        f"{latest_version.folder}/version={latest_version.note['latest']}"
    )


def _record_validation_results(validation_results: DataFrame, out_dir: str) -> None:
    """Write the validation results as a new version, warn about invalid files, and quarantine malformed ones."""
    spark = validation_results.sparkSession
    state = F.col("state")
    observation = Observation()
    count_exprs = {
        name: F.count_if(state == name) for name in (*INVALID_STATES, UNASSIGNED)
    }
    observed_df = validation_results.observe(
        observation,
        *alias_columns(count_exprs),
        F.bool_and(is_directly_accessible(spark)).alias("all_direct"),
    )
    previous_version = Version.latest(spark, f"{out_dir}/file_verdicts")
    version_name = previous_version.new_name()
    observed_df.write.parquet(f"{previous_version.folder}/version={version_name}")
    previous_version.commit({"latest": version_name})

    metrics = observation.get
    if invalid_counts := {name: metrics[name] for name in count_exprs if metrics[name]}:
        log.warning(
            "Files that give no rows: %s; see %s/version=%s",
            invalid_counts,
            previous_version.folder,
            version_name,
        )
    if metrics[MALFORMED]:
        quarantine_files(
            validation_results.filter(state == MALFORMED),
            f"{out_dir}/malformed",
            metrics["all_direct"],
        )


@dataclass(frozen=True)
class IngestionBatch:
    """A validated batch of input files.

    ``verdicts`` holds the persisted validation results for all files. ``records`` holds the records of the valid
    JSON files, as returned by ``split_json_files``.
    """

    verdicts: DataFrame
    records: DataFrame

    @classmethod
    def receive(cls, files: DataFrame, out_dir: str) -> Self:
        """Validate ``files`` against their ``feed``, write the results to ``out_dir`` and quarantine malformed files."""
        feed = F.col("feed")
        is_keyed = F.coalesce(
            *[
                F.when(feed == json_feed.name, json_feed.keyed)
                for json_feed in JSON_FEEDS
            ]
        )
        split_result = split_json_files(
            files.filter(feed.isin(*ALL_FEEDS)).withColumn("keyed", is_keyed)
        )
        unassigned_files = files.filter(
            feed.isNull() | ~feed.isin(*ALL_FEEDS)
        ).withColumn("state", F.lit(UNASSIGNED))
        validation_results = union_all(
            [split_result.verdicts.drop("keyed"), unassigned_files]
        )
        _record_validation_results(validation_results, out_dir)
        return cls(validation_results, split_result.records)

    def tables(self) -> dict[str, DataFrame]:
        """Return a load's four input tables by name. Records are ordered and timestamped by file delivery time."""

        def build_feed_table(feed: Feed) -> DataFrame:
            feed_records = self.records.filter(
                F.col("feed") == feed.name
            ).withColumnRenamed("delivered_at", "saved_at")
            return to_records_table(feed_records, feed, ["saved_at", "file_id"])

        country_files = self.verdicts.filter(
            (F.col("feed") == COUNTRY_FEED) & (F.col("state") == OK)
        )
        readers = {feed.table: partial(build_feed_table, feed) for feed in JSON_FEEDS}
        readers["country_list"] = partial(scan_countries, country_files)
        return dict(
            zip(
                readers, run_concurrently(self.verdicts.sparkSession, *readers.values())
            )
        )
