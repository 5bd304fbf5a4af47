"""Job outputs: JSON Lines, Parquet tables, rejected rows and reports. Every write overwrites the previous output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from pitchside import schemas
from pitchside.functions.text import league_key
from pitchside.operators.screening import filter_rejected
from pitchside.sources.documents import DETAIL_FEED, Feed, scan_or_empty
from pitchside.sources.storage import exists

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_rejected(validated_df: DataFrame, out_dir: str, name: str) -> None:
    """Write the rejected rows and their rejection reasons to ``out_dir/rejected/name``."""
    filter_rejected(validated_df).write.parquet(
        f"{out_dir}/rejected/{name}", "overwrite"
    )


def _write_json_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write ``line`` as JSON Lines.

    Spark writes an empty file for an empty DataFrame, so skip that write unless there is an export to overwrite.
    """
    if exists(df.sparkSession, path) or not df.isEmpty():
        df.select(F.to_json(line, _JSON_OPTIONS)).write.mode("overwrite").text(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one UTF-8 JSON object per row, including null fields."""
    df.write.options(**_JSON_OPTIONS).json(path, "overwrite")


def write_json_records_if_any(materialized_df: DataFrame, path: str) -> None:
    """Like ``write_json_records``, but create no new export for empty input. ``materialized_df`` is read twice."""
    _write_json_lines(materialized_df, F.struct("*"), path)


def _rename_player_fields(
    teams_type: ArrayType, name_mapping: dict[str, str]
) -> ArrayType:
    """Return ``teams_type`` with its player fields renamed. Cast a ``teams`` column to it to apply the renames."""
    team_fields = {field.name: field.dataType for field in teams_type.elementType}
    player_fields = {
        name_mapping.get(field.name, field.name): field.dataType
        for field in team_fields["players"].elementType
    }
    return schemas.records(
        **team_fields | {"players": schemas.records(**player_fields)}
    )


def normalize_player_field_names(details: DataFrame) -> DataFrame:
    """Rename the player fields of detail records from their JSON names to their table column names."""
    name_mapping = {
        json_name: name for name, json_name in schemas.JSON_FIELD_NAMES.items()
    }
    return details.withColumn(
        "teams",
        F.col("teams").cast(
            _rename_player_fields(details.schema["teams"].dataType, name_mapping)
        ),
    )


def write_keyed_details(materialized_df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one ``{league_country_season: record}`` line per detail record.

    Multiple lines can share a key, so a league-season does not have to fit in a single row. No new export is
    created for empty input. ``materialized_df`` is read twice.
    """
    teams = F.col("teams").cast(
        _rename_player_fields(
            materialized_df.schema["teams"].dataType, schemas.JSON_FIELD_NAMES
        )
    )
    line = F.create_map(
        league_key("league_name", "country_name", "season"),
        F.struct(*materialized_df.columns),
    )
    _write_json_lines(materialized_df.withColumn("teams", teams), line, path)


def read_json_export(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a JSON Lines export with the feed's schema, or return an empty DataFrame if it does not exist."""
    schema = schemas.saved(feed.record)
    if feed is not DETAIL_FEED:
        return scan_or_empty(
            spark, path, "json", schema, mode="FAILFAST", **_JSON_OPTIONS
        )
    lines = scan_or_empty(spark, path, "text", schemas.record(value=schemas.STRING))
    record_map = F.from_json(
        "value", MapType(schemas.STRING, schema), {"mode": "FAILFAST", **_JSON_OPTIONS}
    )
    records = lines.select(F.explode(record_map).alias("league_key", "record")).select(
        "league_key", "record.*"
    )
    return normalize_player_field_names(records)
