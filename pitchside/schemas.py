"""Explicit schemas for all input tables and feeds, and the field groups shared across jobs."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

LEAGUE_METRICS = ("club_num", "player_num", "total_value")
TEAM_METRICS = ("squad_size", "avg_age", "foreigners_num", "avg_market", "total_market")
MONEY_METRICS = ("total_value", "avg_market", "total_market")

LEAGUE_FIELDS = ("league_name", "league_url", *LEAGUE_METRICS)
TEAM_FIELDS = ("team_name", "team_url", *TEAM_METRICS)
HEADER_FIELDS = (
    "team_name",
    "table_position",
    "current_transfer_record",
    "national_players_num",
)

# Column names of the season count stats. Two misspellings are kept for compatibility with existing files and tables.
COUNT_STAT_FIELDS = (
    "in_sqaud",
    "appearance",
    "goals",
    "assists",
    "yelow_cards",
    "second_yellow_cards",
    "red_cards",
    "substitutions_on",
    "substitutions_off",
)

PROFILE_TYPES = {
    "player_name": STRING,
    "player_position": STRING,
    "date_of_birth": STRING,
    "nationality": STRING,
    "current_club": STRING,
    "height_cm": INT,
    "foot": STRING,
    "joined_date": STRING,
    "signed_from": STRING,
    "market_value": DOUBLE,
}
SEASON_STAT_TYPES = {
    "age": INT,
    **dict.fromkeys(COUNT_STAT_FIELDS, INT),
    "ppg": DOUBLE,
    "minutes_played": INT,
}
PLAYER_TYPES = PROFILE_TYPES | SEASON_STAT_TYPES

PROFILE_FIELDS = tuple(PROFILE_TYPES)
SEASON_STAT_FIELDS = tuple(SEASON_STAT_TYPES)
PLAYER_FIELDS = tuple(PLAYER_TYPES)
PLAYER_NUMERIC_FIELDS = ("height_cm", "market_value", *SEASON_STAT_FIELDS)

# Maps table column names to JSON field names for the player fields where they differ.
JSON_FIELD_NAMES = {"height_cm": "height_CM", "ppg": "PPG"}

FILE_ORDER_COLUMNS = ("doc_id", "pos")
LEAGUE_KEY = ("country_name", "league_name")
LEAGUE_SEASON_KEY = (*LEAGUE_KEY, "season")
TEAM_KEY = (*LEAGUE_SEASON_KEY, "team_name")


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array type of structs with nullable fields."""
    return ArrayType(record(**fields))


def string_fields(names: Collection[str]) -> dict[str, DataType]:
    """Map each field name to the string type."""
    return dict.fromkeys(names, STRING)


_DOC_METADATA_TYPES = {"doc_id": LONG, "saved_at": TIMESTAMP}
_LEAGUE_SEASON_TYPES = {"country_name": STRING, "league_name": STRING, "season": INT}

COUNTRY_FILE_SCHEMA = record(country_id=STRING, country_name=STRING)
LEAGUE_RECORD_SCHEMA = record(
    country_name=STRING, leagues=records(**string_fields(LEAGUE_FIELDS))
)
TEAM_RECORD_SCHEMA = record(
    **_LEAGUE_SEASON_TYPES, teams=records(**string_fields(TEAM_FIELDS))
)
DETAIL_RECORD_SCHEMA = record(
    **_LEAGUE_SEASON_TYPES,
    teams=records(
        **string_fields(HEADER_FIELDS),
        team_url=STRING,
        players=records(
            **{
                JSON_FIELD_NAMES.get(name, name): data_type
                for name, data_type in PLAYER_TYPES.items()
            }
        ),
    ),
)


def saved(schema: StructType) -> StructType:
    """Prepend the metadata fields ``doc_id`` (sequence number in the export) and ``saved_at`` to a record schema."""
    return StructType([*record(**_DOC_METADATA_TYPES), *schema])


TABLE_SCHEMAS = {
    "country_list": record(country_id=LONG, country_name=STRING),
    "league_labels": record(league_url=STRING, display_name=STRING),
    "league_docs": saved(LEAGUE_RECORD_SCHEMA),
    "team_docs": saved(TEAM_RECORD_SCHEMA),
    "detail_docs": record(
        **_DOC_METADATA_TYPES,
        **_LEAGUE_SEASON_TYPES,
        teams=records(**string_fields(HEADER_FIELDS), players=records(**PLAYER_TYPES)),
    ),
    "squad_rows": record(
        visit_id=LONG,
        row_pos=INT,
        fetched_at=TIMESTAMP,
        team_url=STRING,
        **_LEAGUE_SEASON_TYPES,
        **string_fields(["player_name", "player_position", "birth_text"]),
        flags=ArrayType(STRING),
        **string_fields(
            [
                "current_club",
                "height_text",
                "foot",
                "joined_text",
                "signed_from",
                "value_text",
            ]
        ),
    ),
    "stats_lists": record(
        visit_id=LONG,
        fetched_at=TIMESTAMP,
        team_url=STRING,
        name_texts=ArrayType(STRING),
        cell_texts=ArrayType(STRING),
        minute_texts=ArrayType(STRING),
    ),
    "feed_files": record(file_id=LONG, feed=STRING, file_text=STRING),
    "delivered_files": record(
        file_id=LONG, delivered_at=TIMESTAMP, feed=STRING, file_text=STRING
    ),
    "site_pages": record(
        fetch_id=LONG,
        fetched_at=TIMESTAMP,
        url=STRING,
        kind=STRING,
        status=INT,
        redirect_to=STRING,
        html=STRING,
    ),
}


def prune_nested_fields(
    schema: StructType, nested_fields: Collection[str]
) -> StructType:
    """Return ``schema`` with its arrays of structs pruned to ``nested_fields``.

    Spark's nested schema pruning does not handle multiple fields through ``explode``, so a job that
    needs two of a player's 22 fields has to prune its read schema explicitly.
    """

    def is_struct_array(field: StructField) -> bool:
        return isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        )

    def prune_struct(struct: StructType, selected_names: Collection[str]) -> StructType:
        fields = []
        for field in struct:
            if not is_struct_array(field):
                if field.name in selected_names:
                    fields.append(field)
            elif element_type := prune_struct(
                field.dataType.elementType, nested_fields
            ):
                fields.append(StructField(field.name, ArrayType(element_type)))
        return StructType(fields)

    return prune_struct(schema, schema.names)
