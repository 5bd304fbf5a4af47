"""Jobs that audit delivered feed files, parse them into rows and refresh the warehouse from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchside import schemas
from pitchside.entities.details import explode_players
from pitchside.entities.records import parse_metric_columns
from pitchside.entities.relations import WAREHOUSE_TABLES
from pitchside.functions.arrays import array_size_or_zero
from pitchside.functions.text import has_text, strip_to_null
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.reshape import flatten, ensure_parallelism, union_all
from pitchside.plans.warehouse import (
    load_warehouse,
    prepare_loads,
    refresh_warehouse,
    stored_totals,
)
from pitchside.schemas import (
    HEADER_FIELDS,
    LEAGUE_FIELDS,
    LEAGUE_SEASON_KEY,
    PLAYER_FIELDS,
    TEAM_FIELDS,
)
from pitchside.sources import documents
from pitchside.sources.catalog import Warehouse
from pitchside.sources.documents import (
    COUNTRY_FEED,
    DETAIL_FEED,
    JSON_FEEDS,
    LEAGUE_FEED,
    TEAM_FEED,
    Feed,
)
from pitchside.sources.handovers import (
    ALL_FEEDS,
    IngestionBatch,
    list_inbox_files,
    scan_countries,
)
from pitchside.sources.landing import land_files
from pitchside.sources.tables import read_table
from pitchside.sources.verdicts import (
    INVALID_STATES,
    UNREADABLE,
    InvalidFilesError,
    raise_on_invalid_files,
)
from pitchside.workspace import resolve_output_dir

# Pruned to the fields the record summary needs. Array elements are only counted, so one field of each is enough.
_RECORD_LINE_SCHEMA = """
    file_id bigint, record_pos int, league_key string,
    record struct<
        country_name string, league_name string, season int,
        leagues array<struct<league_name string>>, teams array<struct<players array<struct<player_name string>>>>
    >,
    feed string
"""


def _read_deliveries(
    spark: SparkSession, data_dir: str, *feeds: str, table: str = "feed_files"
) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, table).filter(F.col("feed").isin(*feeds))
    )


def _ingest_records(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir, f"read_{feed.name}")
    files = land_files(
        _read_deliveries(spark, data_dir, feed.name), f"{out_dir}/landing"
    )
    return documents.parse_records(IngestionBatch.receive(files, out_dir).records, feed)


def read_country_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per record in the delivered country CSV files."""
    deliveries = _read_deliveries(spark, data_dir, COUNTRY_FEED).withColumn(
        "has_text", has_text("file_text")
    )
    files = land_files(
        deliveries, f"{resolve_output_dir(spark, out_dir, 'read_countries')}/landing"
    )
    return scan_countries(files.filter("has_text")).withColumn(
        "country_name", strip_to_null("country_name")
    )


def read_league_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per league in the valid league files, with its raw string fields and position in the file."""
    leagues = flatten(_ingest_records(spark, data_dir, out_dir, LEAGUE_FEED), "leagues")
    return leagues.select(
        "file_id", "record_pos", "pos", "country_name", *LEAGUE_FIELDS
    )


def read_team_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per team in the valid team files, with its metrics parsed as numbers."""
    teams = parse_metric_columns(
        flatten(_ingest_records(spark, data_dir, out_dir, TEAM_FEED), "teams")
    )
    return teams.select(
        "file_id", "record_pos", "pos", *LEAGUE_SEASON_KEY, *TEAM_FIELDS
    )


def read_detail_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per player in the valid details files, with the team and league-season fields."""
    players = explode_players(
        flatten(_ingest_records(spark, data_dir, out_dir, DETAIL_FEED), "teams")
    )
    position_columns = ["file_id", "league_key", "pos", "player_pos"]
    return players.select(
        *position_columns, *LEAGUE_SEASON_KEY, *HEADER_FIELDS, *PLAYER_FIELDS
    )


def _list_input_files(
    spark: SparkSession, data_dir: str, out_dir: str, inbox: str | None, *feeds: str
) -> DataFrame:
    """List the files in ``inbox`` if given; otherwise land and list the ``delivered_files`` for ``feeds``."""
    if inbox:
        return list_inbox_files(spark, inbox)
    return land_files(
        _read_deliveries(spark, data_dir, *feeds, table="delivered_files"),
        f"{out_dir}/landing",
    )


def write_record_lines(files: DataFrame, out_dir: str) -> str:
    """Convert JSON files of any size to JSON Lines, partitioned by feed, and return the output directory.

    ``files`` must have ``file_id``, ``feed``, ``path`` and ``size``. Each line contains ``file_id``, ``record_pos``,
    ``league_key`` and the full ``record``. Malformed files are skipped; an unreadable file raises
    ``InvalidFilesError``.
    """
    lines_dir = f"{out_dir}/record_lines"
    batch = IngestionBatch.receive(files, out_dir)
    raise_on_invalid_files(batch.verdicts, [UNREADABLE])
    metadata_json = F.to_json(
        F.struct("file_id", "record_pos", "league_key"), {"ignoreNullFields": "false"}
    )
    line = F.concat(
        F.left(metadata_json, F.length(metadata_json) - 1),
        F.lit(',"record":'),
        "record_text",
        F.lit("}"),
    )
    lines = batch.records.select("feed", line.alias("line"))
    lines.write.option("partitionOverwriteMode", "static").partitionBy("feed").mode(
        "overwrite"
    ).text(lines_dir)
    return lines_dir


def split_handover_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Convert the JSON feed files to JSON Lines, then read them back and summarize each record.

    Input comes from ``delivered_files`` or, if ``inbox`` is given, from its ``leagues``, ``teams`` and ``details``
    directories, with file IDs assigned by path. Inbox files may exceed the size limit of a single column value.
    """
    out_dir = resolve_output_dir(spark, out_dir, "split_handover_files")
    files = _list_input_files(
        spark, data_dir, out_dir, inbox, *[feed.name for feed in JSON_FEEDS]
    )
    lines = spark.read.json(write_record_lines(files, out_dir), _RECORD_LINE_SCHEMA)
    leagues = F.col("record.leagues")
    teams = F.col("record.teams")
    entry_count = F.when(
        F.col("feed") == LEAGUE_FEED.name, array_size_or_zero(leagues)
    ).otherwise(array_size_or_zero(teams))
    player_count = F.aggregate(
        teams,
        F.lit(0).cast("bigint"),
        lambda acc, team: acc + array_size_or_zero(team.players),
    )
    return lines.select(
        "file_id",
        "feed",
        "record_pos",
        "league_key",
        *[f"record.{name}" for name in LEAGUE_SEASON_KEY],
        entry_count.cast("bigint").alias("entries"),
        F.coalesce(player_count, F.lit(0)).alias("players"),
    )


def refresh_from_files(
    files: DataFrame, out_dir: str, strict: bool = True
) -> DataFrame:
    """Fully refresh the four tables in ``out_dir`` from one crawl's ``files`` and return a row count reconciliation.

    ``files`` must have ``file_id``, ``feed``, ``path``, ``size`` and ``delivered_at``. Each file's validation result
    is written first. A missing, blank or malformed file raises ``InvalidFilesError``, which identifies it, before any
    table changes. If ``strict`` is false, such files are skipped and only an unreadable file aborts the run.
    """
    batch = IngestionBatch.receive(files, out_dir)
    raise_on_invalid_files(batch.verdicts, INVALID_STATES if strict else [UNREADABLE])
    return refresh_warehouse(
        files.sparkSession, out_dir, prepare_loads(batch.tables().get)
    )


def load_delivered_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh the warehouse from one crawl's valid files, in delivery order, and return a row count reconciliation.

    Input comes from ``delivered_files`` or, if ``inbox`` is given, from its ``countries``, ``leagues``, ``teams`` and
    ``details`` directories. With ``strict``, any invalid file aborts the run before any table changes.
    """
    out_dir = resolve_output_dir(spark, out_dir, "load_delivered_files")
    files = _list_input_files(spark, data_dir, out_dir, inbox, *ALL_FEEDS)
    if inbox and files.dropna(subset="feed").isEmpty():
        raise FileNotFoundError(
            f"No files in the feed folders of {inbox}; a refresh would empty all tables."
        )
    return refresh_from_files(files, out_dir, strict)


def guard_warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attempt a strict refresh from the delivered files, then run it again without any files that failed validation.

    Each of the two runs reports its invalid input files and the totals of every table afterwards. A warehouse with
    no tables is first initialized with ``load_warehouse``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "guard_warehouse_refresh")
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    reports = []
    if not any(map(warehouse.has, WAREHOUSE_TABLES)):
        load_warehouse(spark, data_dir, out_dir)
    files = _list_input_files(spark, data_dir, out_dir, None, *ALL_FEEDS)
    for run in (1, 2):
        try:
            refresh_from_files(files, out_dir)
            outcome = "replaced"
        except InvalidFilesError as exc:
            file_metadata = {
                "run": F.lit(run),
                "kind": F.lit("file"),
                "item": F.col("file_id").cast("string"),
            }
            reports.append(exc.damaged.withColumns(file_metadata))
            files, outcome = (
                sort_merge_join(files, exc.damaged, "file_id", "left_anti"),
                "kept",
            )
        table_metadata = {
            "run": F.lit(run),
            "kind": F.lit("table"),
            "item": F.col("table_name"),
            "state": F.lit(outcome),
        }
        reports.append(stored_totals(warehouse).withColumns(table_metadata))
    return union_all(reports).select(
        "run", "kind", "item", "state", "stored_rows", "value_sum"
    )


def audit_documents(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's validation ``state`` and, for valid files, the counts of ``records`` and ``entries``."""
    record_texts = F.map_values("record_texts") if feed.keyed else F.col("record_texts")
    entries_schema = schemas.record(**{feed.entries: ArrayType(schemas.STRING)})
    entries_per_record = F.transform(
        record_texts,
        lambda text: array_size_or_zero(
            F.from_json(text, entries_schema)[feed.entries]
        ),
    )
    entry_count = F.aggregate(
        entries_per_record, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    counts = {
        "records": F.array_size(record_texts).cast("bigint"),
        "entries": entry_count,
    }
    return (
        documents.validate_documents(files, feed)
        .withColumns(counts)
        .drop("file_text", "record_texts")
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the JSON feed files to detect missing, empty or truncated files before loading."""
    audits = [
        audit_documents(_read_deliveries(spark, data_dir, feed.name), feed)
        for feed in JSON_FEEDS
    ]
    return union_all(audits)
