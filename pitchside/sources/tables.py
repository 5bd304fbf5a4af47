"""Readers for the input tables in each supported format.

A data directory stores each table under its name, as a file or a directory of files:

- ``<name>.parquet``;
- ``<name>.jsonl``, exported by an upstream job, so a job's output directory is also a valid data directory;
- ``<name>.json``, whole JSON documents as written by a crawler;
- ``country_list.csv``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators.ordering import assign_ids
from pitchside.operators.reshape import create_literal_df
from pitchside.sources import documents
from pitchside.sources.discovery import discover_files
from pitchside.sources.exports import read_json_export, normalize_player_field_names
from pitchside.sources.splitting import split_json_files
from pitchside.sources.storage import exists, glob_paths
from pitchside.sources.verdicts import DATA_LOSS_STATES, raise_on_invalid_files

# The site's country IDs for the five major European leagues.
DEFAULT_COUNTRIES = {
    189: "England",
    50: "France",
    40: "Germany",
    75: "Italy",
    157: "Spain",
}

_FILE_FORMATS = ("parquet", "jsonl", "json", "csv")
_FEEDS_BY_TABLE = {feed.table: feed for feed in documents.JSON_FEEDS}


def to_records_table(
    raw_records_df: DataFrame, feed: documents.Feed, file_order: Sequence[str]
) -> DataFrame:
    """Parse the records from ``split_json_files``, assigning ``doc_id`` by ``file_order`` and record position."""
    numbered_df = assign_ids(raw_records_df, [*file_order, "record_pos"], "doc_id")
    records_df = documents.parse_records(numbered_df, feed).select(
        *schemas.saved(feed.record).names
    )
    return normalize_player_field_names(records_df) if feed.keyed else records_df


def read_json_documents(
    spark: SparkSession, path: str, feed: documents.Feed
) -> DataFrame:
    """Read the records of JSON files of any size at ``path``, ordered by file name and timestamped by their file.

    A blank file yields no records. A malformed file raises ``InvalidFilesError``, because continuing without its
    records would overwrite the output that earlier runs derived from them.
    """
    split_result = split_json_files(
        discover_files(spark, path).withColumn("keyed", F.lit(feed.keyed))
    )
    raise_on_invalid_files(split_result.verdicts, DATA_LOSS_STATES)
    return to_records_table(split_result.records, feed, ["path"])


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    extensions = {
        path.rpartition(".")[2] for path in glob_paths(spark, f"{data_dir}/{name}.*")
    }
    return f"{data_dir}/{name}.{next((fmt for fmt in _FILE_FORMATS if fmt in extensions), _FILE_FORMATS[0])}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    location: str | None = None,
    nested: Collection[str] | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read table ``name`` with its declared schema, from ``location`` if given, otherwise from ``data_dir``.

    ``nested`` prunes arrays of structs to the listed fields. A missing table raises ``FileNotFoundError``,
    or yields an empty DataFrame if ``missing_ok`` is set.
    """
    location = (location or _resolve_table_path(spark, data_dir, name)).rstrip("/")
    schema = (
        schemas.TABLE_SCHEMAS[name]
        if nested is None
        else schemas.prune_nested_fields(schemas.TABLE_SCHEMAS[name], nested)
    )
    if not exists(spark, location):
        if missing_ok:
            return documents.create_empty_df(spark, schema)
        raise FileNotFoundError(f"No table {name} at {location}")
    match location.rpartition(".")[2]:
        case "csv":
            return documents.scan_country_csv(spark, location)
        case "json":
            return read_json_documents(spark, location, _FEEDS_BY_TABLE[name]).to(
                schema
            )
        case "jsonl":
            return read_json_export(spark, location, _FEEDS_BY_TABLE[name]).to(schema)
    return spark.read.schema(schema).parquet(location)


def read_countries_to_crawl(
    spark: SparkSession, data_dir: str, use_defaults: bool = False
) -> DataFrame:
    """Read the required country list from ``data_dir``, or return ``DEFAULT_COUNTRIES`` if ``use_defaults`` is set."""
    if not use_defaults:
        return read_table(spark, data_dir, "country_list")
    countries_df = create_literal_df(
        spark,
        country_id=DEFAULT_COUNTRIES.keys(),
        country_name=DEFAULT_COUNTRIES.values(),
    )
    return countries_df.to(schemas.TABLE_SCHEMAS["country_list"])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet table ``name`` as a stream of its existing and newly arriving files.

    Micro-batches are capped at ``files_per_batch`` files, or 1 GiB per core, so a large backlog is checkpointed often.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 1024**3
        )
    # The default maxFileAge skips files a week older than the newest. The brace glob matches a file or a directory.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
