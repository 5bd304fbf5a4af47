"""Read and validate the raw JSON documents and CSV files delivered by crawlers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from pitchside import schemas
from pitchside.functions.columns import let
from pitchside.functions.numbers import to_whole_number
from pitchside.functions.text import has_text
from pitchside.operators.reshape import evaluate_once
from pitchside.sources.storage import exists

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Split lines on LF and trim a preceding CR as whitespace, so a file can mix LF and CRLF line endings.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}


@dataclass(frozen=True)
class Feed:
    """A JSON feed definition. Each document is an array of records or, if ``keyed``, an object with records as values."""

    name: str
    table: str
    record: StructType
    entries: str
    keyed: bool = False


LEAGUE_FEED = Feed("leagues", "league_docs", schemas.LEAGUE_RECORD_SCHEMA, "leagues")
TEAM_FEED = Feed("teams", "team_docs", schemas.TEAM_RECORD_SCHEMA, "teams")
DETAIL_FEED = Feed(
    "details", "detail_docs", schemas.DETAIL_RECORD_SCHEMA, "teams", keyed=True
)
JSON_FEEDS = (LEAGUE_FEED, TEAM_FEED, DETAIL_FEED)
COUNTRY_FEED = "countries"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def scan_or_empty(
    spark: SparkSession, path: str, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Read ``path`` with an explicit schema, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.load(path, file_format, schema, **options)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def scan_country_csv(
    spark: SparkSession, path: str | list[str], *file_columns: Column
) -> DataFrame:
    """Read country rows from CSV files, prepending ``file_columns``, which may reference the scan's ``_metadata``.

    The ID is read as a string and then parsed, so an invalid value does not drop the row or the file.
    """
    df = spark.read.load(path, "csv", schemas.COUNTRY_FILE_SCHEMA, **_CSV_OPTIONS)
    return df.select(
        *file_columns,
        to_whole_number("country_id", "bigint").alias("country_id"),
        "country_name"
    )


def _split_json_document(text: Column, feed: Feed) -> Column:
    """Split a document into unparsed JSON records. Return null unless ``text`` is exactly one valid document.

    ``from_json`` ignores trailing content after the first value and accepts a single object as an array. To detect
    both, the text is parsed as the middle element of an array, between two sentinels. The sentinels hold a hash of
    the text, so they cannot collide with its content.
    """
    document_type = (
        MapType(schemas.STRING, schemas.STRING)
        if feed.keyed
        else ArrayType(schemas.STRING)
    )
    envelope_schema = schemas.record(
        items=ArrayType(document_type), _corrupt_record=schemas.STRING
    )

    def parse_with_sentinels(digest: Column) -> Column:
        def extract_document(parsed: Column) -> Column:
            parsed_digests = [
                F.try_element_at(
                    F.get(parsed["items"], index), F.lit("mark" if feed.keyed else 1)
                )
                for index in (0, 2)
            ]
            is_valid = (
                parsed["_corrupt_record"].isNull()
                & (parsed_digests[0] == digest)
                & (parsed_digests[1] == digest)
            )
            return F.when(is_valid, F.get(parsed["items"], 1))

        sentinel = F.format_string('{"mark":"%s"}' if feed.keyed else '["%s"]', digest)
        wrapped_json = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        return let(
            F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS),
            extract_document,
        )

    return let(F.md5(text), parse_with_sentinels)


def validate_documents(files: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``state`` of each ``file_text`` (missing, empty, malformed or ok) and, if ok, its ``record_texts``."""
    text = F.col("file_text")
    state = (
        F.when(F.col("record_texts").isNotNull(), "ok")
        .when(text.isNull(), "missing")
        .when(has_text(text), "malformed")
        .otherwise("empty")
    )
    return evaluate_once(
        files, {"record_texts": _split_json_document(text, feed)}
    ).withColumn("state", state)


def parse_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``record_text`` with the feed's record schema and replace it with the resulting columns."""
    return df.select(
        "*", F.inline(F.array(F.from_json("record_text", feed.record)))
    ).drop("record_text")
