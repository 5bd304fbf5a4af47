"""Parse raw squad and season stats cells into typed player rows."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.entities.records import strip_names
from pitchside.functions import numbers
from pitchside.functions.arrays import (
    compact_strings,
    nullify_earlier_duplicates,
    stride_slice,
)
from pitchside.functions.columns import alias_columns, let
from pitchside.functions.dates import birth_date_text, mark_unknown_date
from pitchside.functions.text import (
    UNKNOWN_TEXT,
    has_text,
    join_nationalities,
    strip_text,
    strip_to_null,
)
from pitchside.operators.dedup import dedup_first, dedup_last, latest_version_rows
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.reshape import flatten, zip_by_position
from pitchside.schemas import COUNT_STAT_FIELDS, SEASON_STAT_FIELDS

VISIT_ORDER_COLUMNS = ("fetched_at", "visit_id")
_ROW_KEYS = ("team_url", "row_pos", *VISIT_ORDER_COLUMNS)

# A stats row has two name links and 13 centred cells; STAT_CELL_INDEXES maps each stat to its cell.
NAMES_PER_PLAYER = 2
CELLS_PER_PLAYER = 13
STAT_CELL_INDEXES = {
    "age": 1,
    **{name: 3 + index for index, name in enumerate(COUNT_STAT_FIELDS)},
    "ppg": 12,
}

# Looks up a raw cell by name, as either a top-level column or a struct field.
CellGetter = Callable[[str], Column]


def deduplicate_squad_rows(rows: DataFrame) -> DataFrame:
    """Keep one squad row per ``visit_id`` and ``row_pos``. Rows that share this key are exact duplicates."""
    return dedup_first(rows, ["visit_id", "row_pos"], ["fetched_at"])


def get_latest_visit_rows(rows: DataFrame, *fields: str) -> DataFrame:
    """Return the key columns and ``fields`` of each team's latest visit, with names stripped. Duplicates are kept."""
    return strip_names(
        latest_version_rows(
            rows.select(*_ROW_KEYS, *fields), ["team_url"], VISIT_ORDER_COLUMNS
        )
    )


def get_squad_members(rows: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate ``get_latest_visit_rows``. This adds a shuffle, which jobs unaffected by duplicates can skip."""
    return deduplicate_squad_rows(get_latest_visit_rows(rows, *fields))


def parse_profile_columns(get_cell: CellGetter = F.col) -> dict[str, Column]:
    """Parse the ten profile fields from the raw cells of a squad row. Dates remain strings."""
    return {
        "player_name": strip_to_null(get_cell("player_name")),
        "player_position": strip_to_null(get_cell("player_position")),
        "date_of_birth": birth_date_text(get_cell("birth_text")),
        "nationality": join_nationalities(get_cell("flags")),
        "current_club": F.coalesce(get_cell("current_club"), F.lit(UNKNOWN_TEXT)),
        "height_cm": numbers.parse_height_cm(get_cell("height_text")),
        "foot": get_cell("foot"),
        "joined_date": mark_unknown_date(get_cell("joined_text")),
        "signed_from": F.coalesce(get_cell("signed_from"), F.lit(UNKNOWN_TEXT)),
        "market_value": numbers.parse_player_value(get_cell("value_text")),
    }


def _parse_stat_columns(
    minutes_text: Column, get_cell: CellGetter = F.col
) -> dict[str, Column]:
    parsers = {
        "age": numbers.to_whole_number,
        **dict.fromkeys(COUNT_STAT_FIELDS, numbers.int_or_zero),
        "ppg": numbers.float_or_zero,
    }
    stat_cols = {
        name: parsers[name](F.get(get_cell("cell_texts"), index))
        for name, index in STAT_CELL_INDEXES.items()
    }
    return stat_cols | {"minutes_played": numbers.parse_minutes(minutes_text)}


def _last_row_by_name(page_rows: Column) -> Column:
    """Map each player name on a page to its last row, with keys ordered by first occurrence."""

    def build_map(names: Column) -> Column:
        unique_names = F.array_distinct(F.array_compact(names))
        reverse_positions = F.transform(
            unique_names,
            lambda name: F.array_position(F.reverse(names), name).cast("int"),
        )
        return F.map_from_arrays(
            unique_names,
            F.transform(reverse_positions, lambda pos: F.element_at(page_rows, -pos)),
        )

    return let(
        F.transform(page_rows, lambda row: strip_to_null(row.player_name)), build_map
    )


def merge_page_players(squad: Column, stats: Column) -> Column:
    """Merge the parsed arrays of one squad page and one stats page within a row, like ``join_player_stats``."""

    def build_player(profile_row: Column, stats_row: Column) -> Column:
        stat_cols = _parse_stat_columns(stats_row.minutes_text, stats_row.getField)
        matched_stats = {
            name: F.when(stats_row.isNotNull(), stat)
            for name, stat in stat_cols.items()
        }
        return F.struct(
            *alias_columns(parse_profile_columns(profile_row.getField) | matched_stats)
        )

    def build_players(stats_by_name: Column) -> Column:
        return F.transform(
            F.map_entries(_last_row_by_name(squad)),
            lambda entry: let(
                F.try_element_at(stats_by_name, entry.key),
                partial(build_player, entry.value),
            ),
        )

    return F.coalesce(let(_last_row_by_name(stats), build_players), F.array())


def explode_player_profiles(pages: DataFrame, key: str) -> DataFrame:
    """Explode the parsed ``squad`` array into ``key``, ``row_pos`` and profile columns, skipping blank names."""
    rows = flatten(pages.select(key, "squad"), "squad", pos="row_pos").filter(
        has_text("player_name")
    )
    return rows.select(key, "row_pos", *alias_columns(parse_profile_columns()))


def explode_player_stats(pages: DataFrame, key: str) -> DataFrame:
    """Explode the parsed ``stats`` array into ``key``, ``row_pos``, name and season stats, skipping blank names."""
    rows = flatten(pages.select(key, "stats"), "stats", pos="row_pos").filter(
        has_text("player_name")
    )
    columns = {
        "player_name": strip_text("player_name"),
        **_parse_stat_columns(F.col("minutes_text")),
    }
    return rows.select(key, "row_pos", *alias_columns(columns))


def explode_stats_arrays(df: DataFrame, last_only: bool = False) -> DataFrame:
    """Explode a page's flat arrays into one row of season stats per player. Stats past the end of an array are null.

    Only every second non-blank name is used, because each full name is followed by a short name. With ``last_only``,
    only the last occurrence of each name on a page is kept.
    """
    passthrough_cols = df.drop("name_texts", "cell_texts", "minute_texts").columns
    pages = df.withColumn(
        "name_texts", stride_slice(compact_strings("name_texts"), 0, NAMES_PER_PLAYER)
    )
    if last_only:
        pages = pages.withColumn("name_texts", nullify_earlier_duplicates("name_texts"))
    strides = {"cell_texts": CELLS_PER_PLAYER, "minute_texts": 1}
    rows = zip_by_position(
        pages, "name_texts", "player_name", "player_pos", strides
    ).dropna(subset=["player_name"])
    stat_cols = _parse_stat_columns(F.get("minute_texts", 0))
    stat_cols |= {
        name: F.when(F.array_size("cell_texts") > index, stat_cols[name])
        for name, index in STAT_CELL_INDEXES.items()
    }
    return rows.select(
        *passthrough_cols, "player_pos", "player_name", *alias_columns(stat_cols)
    )


def join_player_stats(
    squads: DataFrame, stats: DataFrame, team_key: Sequence[str] = ("team_url",)
) -> DataFrame:
    """Left-join season ``stats`` to ``squads`` on team and player name, adding a ``matched`` flag.

    Both sides are deduplicated on the join key, taking values from the last ``row_pos``. A squad player keeps the
    position of their first occurrence.
    """
    join_key = [*team_key, "player_name"]
    deduped_stats = dedup_last(
        stats.select(
            *join_key, "row_pos", F.lit(True).alias("matched"), *SEASON_STAT_FIELDS
        ),
        join_key,
        "row_pos",
    )
    players = sort_merge_join(
        dedup_last(squads, join_key, "row_pos"),
        deduped_stats.drop("row_pos"),
        join_key,
        "left",
    )
    return players.fillna({"matched": False})
