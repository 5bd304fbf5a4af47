"""Shared DuckDB subqueries for entries, current teams and squad members, used by the jobs' SQL statements."""

from collections.abc import Sequence

from pitchside.functions.notations_sql import (
    count,
    map_columns,
    is_not_blank,
    metric,
    minutes,
    number,
    strip,
    whole,
)
from pitchside.schemas import COUNT_STAT_FIELDS, LEAGUE_METRICS, TEAM_METRICS


def entries(source: str, column: str, pos: str = "pos") -> str:
    return f"""(
        SELECT * EXCLUDE (item), item.*
        FROM (SELECT * EXCLUDE ({column}), (generate_subscripts({column}, 1) - 1)::INTEGER AS {pos},
                     unnest({column}) AS item
              FROM {source}))"""


def long(source: str, cols: Sequence[str]) -> str:
    """Unpivot ``cols`` of ``source`` to long format, with the column name in ``metric`` and its value in ``v``."""
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT *, '{name}' AS metric, {name} AS v FROM {source}" for name in cols
        )
        + ")"
    )


def unpivot_pairs(source: str, pairs: Sequence[tuple[str, str]]) -> str:
    """Unpivot each column pair into ``x`` and ``y``, keeping rows where both are non-null plus one null row per pair."""
    selects = [f"""SELECT '{x}' AS x_metric, '{y}' AS y_metric, x, y
            FROM (SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM {source} WHERE {x} NOTNULL AND {y} NOTNULL
                  UNION ALL SELECT NULL, NULL)""" for x, y in pairs]
    return "(" + " UNION ALL ".join(selects) + ")"


LEAGUE_ENTRIES = entries("league_docs", "leagues")
TEAM_ENTRIES = entries("team_docs", "teams")
DETAIL_ENTRIES = f"""(
    SELECT * REPLACE ({map_columns(["country_name", "league_name", "team_name"], strip)})
    FROM {entries("detail_docs", "teams")})"""

TYPED_LEAGUES = f"""(
    SELECT * REPLACE ({map_columns(["country_name", "league_name"], strip)}, {map_columns(LEAGUE_METRICS, metric)})
    FROM {LEAGUE_ENTRIES})"""
DEDUPLICATED_LEAGUES = f"""(
    SELECT * FROM {TYPED_LEAGUES} WHERE {is_not_blank("league_url")}
    QUALIFY row_number() OVER (PARTITION BY league_url ORDER BY doc_id, pos) = 1)"""

TYPED_TEAMS = f"""(
    SELECT * REPLACE ({map_columns(["country_name", "league_name", "team_name"], strip)}, {map_columns(TEAM_METRICS, metric)})
    FROM {TEAM_ENTRIES})"""
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in TEAM_METRICS)
COMPLETE_TEAMS = f"(SELECT * FROM {TYPED_TEAMS} WHERE {IS_COMPLETE})"
DEDUPLICATED_TEAMS = f"""(
    SELECT * FROM {TYPED_TEAMS} WHERE {is_not_blank("team_url")} AND team_url <> 'empty string'
    QUALIFY row_number() OVER (PARTITION BY team_url ORDER BY doc_id, pos) = 1)"""

TEAM_KEY = "country_name, league_name, season, team_name"
HAS_TEAM_KEY = "country_name <> '' AND league_name <> '' AND team_name <> '' AND season IS NOT NULL"
CURRENT_TEAMS = f"""(
    SELECT * FROM {DETAIL_ENTRIES} WHERE {HAS_TEAM_KEY}
    QUALIFY row_number() OVER (PARTITION BY {TEAM_KEY} ORDER BY saved_at DESC, doc_id DESC, pos DESC) = 1)"""
CURRENT_PLAYERS = f"""(
    SELECT * REPLACE (nullif(market_value, 'NaN') AS market_value, nullif(ppg, 'NaN') AS ppg)
    FROM {entries(CURRENT_TEAMS, "players", "player_pos")})"""
SQUAD_VALUE = "list_sum([nullif(p.market_value, 'NaN') FOR p IN players])"

SQUAD_MEMBERS = f"""(
    SELECT * REPLACE ({map_columns(["country_name", "league_name", "player_name", "player_position"], strip)})
    FROM (SELECT DISTINCT * FROM squad_rows)
    QUALIFY rank() OVER (PARTITION BY team_url ORDER BY fetched_at DESC, visit_id DESC) = 1)"""


def _cell(index: int) -> str:
    return f"cell_texts[13 * player_pos + {index + 1}]"


def _if_cell_exists(index: int, expr: str) -> str:
    return f"CASE WHEN len(cell_texts) > 13 * player_pos + {index} THEN {expr} END"


_COUNTER_COLUMNS = ", ".join(
    f"{_if_cell_exists(i, count(_cell(i)))} AS {name}"
    for i, name in enumerate(COUNT_STAT_FIELDS, 3)
)
STATS_PLAYERS = f"""(
    WITH pages AS (
        SELECT *, [{strip("t")} FOR t IN name_texts IF {is_not_blank("t")}] AS names
        FROM (SELECT DISTINCT * FROM stats_lists)),
    places AS (SELECT *, unnest(range((len(names) + 1) // 2))::INTEGER AS player_pos FROM pages)
    SELECT visit_id, player_pos, team_url, names[2 * player_pos + 1] AS player_name, {whole(_cell(1))} AS age,
           {_COUNTER_COLUMNS}, {_if_cell_exists(12, f"coalesce({number(_cell(12))}, 0)")} AS ppg,
           {minutes("minute_texts[player_pos + 1]")} AS minutes_played, fetched_at
    FROM places)"""

FETCHES = "(SELECT DISTINCT * EXCLUDE (html) FROM site_pages)"
