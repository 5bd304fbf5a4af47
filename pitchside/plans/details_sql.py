"""DuckDB reference queries for the team details jobs."""

from pitchside.entities.entities_sql import (
    CURRENT_TEAMS,
    DETAIL_ENTRIES,
    HAS_TEAM_KEY,
    TEAM_KEY,
    SQUAD_VALUE,
)
from pitchside.functions.notations_sql import money, number

_PLAYER_COUNT = "coalesce(len(players), 0)::INTEGER"
_PLAYERS_WITH_AGE_COUNT = (
    "coalesce(len([p FOR p IN players IF p.age IS NOT NULL]), 0)::INTEGER"
)

STATS_COVERAGE = f"""
SELECT {TEAM_KEY}, {_PLAYER_COUNT} AS players, {_PLAYERS_WITH_AGE_COUNT} AS players_with_age, players_with_age > 0 AS has_stats
FROM {CURRENT_TEAMS}
"""

TYPED_HEADERS = f"""
SELECT {TEAM_KEY}, try_cast(trunc({number("table_position")}) AS INTEGER) AS table_position,
       try_cast(trunc({number("national_players_num")}) AS INTEGER) AS national_players_num,
       {money("current_transfer_record")} AS transfer_record
FROM {CURRENT_TEAMS}
"""

EXPORTED_LEAGUE_SEASONS = f"""
SELECT country_name, league_name, season, concat_ws('_', league_name, country_name, season) AS league_key,
       count(*) AS teams, sum({_PLAYER_COUNT})::BIGINT AS players, sum({_PLAYERS_WITH_AGE_COUNT})::BIGINT AS players_with_age,
       coalesce(sum({SQUAD_VALUE}), 0) AS market_value
FROM {CURRENT_TEAMS} GROUP BY country_name, league_name, season
"""

MERGED_TEAMS = f"""
WITH saves AS (
    SELECT *, saved_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AS is_update FROM {DETAIL_ENTRIES} WHERE {HAS_TEAM_KEY})
SELECT {TEAM_KEY},
       CASE WHEN NOT is_update THEN 'kept' WHEN bool_and(is_update) OVER team THEN 'inserted'
            ELSE 'replaced' END AS action,
       doc_id, saved_at, table_position, {_PLAYER_COUNT} AS players, coalesce({SQUAD_VALUE}, 0) AS market_value
FROM saves WINDOW team AS (PARTITION BY {TEAM_KEY})
QUALIFY row_number() OVER (PARTITION BY {TEAM_KEY} ORDER BY saved_at DESC, doc_id DESC, pos DESC) = 1
"""
