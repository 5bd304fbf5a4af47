"""DuckDB SQL reference queries for the squad jobs."""

from pitchside.entities.entities_sql import (
    DEDUPLICATED_TEAMS,
    SQUAD_MEMBERS,
    STATS_PLAYERS,
)
from pitchside.functions.notations_sql import (
    bare,
    parse_birth_date,
    date,
    map_columns,
    parse_height,
    value,
)
from pitchside.schemas import SEASON_STAT_FIELDS

TYPED_PROFILES = f"""
SELECT visit_id, row_pos, team_url, {map_columns(["player_name", "player_position"], bare)},
       {parse_birth_date("birth_text")} AS date_of_birth, list_aggregate(flags, 'string_agg', ', ') AS nationality,
       coalesce(current_club, 'empty string') AS current_club, {parse_height("height_text")} AS height_cm,
       {bare("foot")} AS foot, {date("joined_text")} AS joined_date,
       coalesce(signed_from, 'empty string') AS signed_from, {value("value_text")} AS market_value
FROM (SELECT DISTINCT * FROM squad_rows)
"""

UNPACKED_STATS = f"SELECT * EXCLUDE (fetched_at) FROM {STATS_PLAYERS}"

SQUADS_WITH_STATS = f"""
WITH squads AS (
    SELECT team_url, player_name, min(row_pos) AS row_pos, last(player_position ORDER BY row_pos) AS player_position,
           last({value("value_text")} ORDER BY row_pos) AS market_value
    FROM {SQUAD_MEMBERS} WHERE player_name <> '' GROUP BY team_url, player_name),
figures AS (
    SELECT * FROM {STATS_PLAYERS}
    WHERE visit_id IN (SELECT last(visit_id ORDER BY fetched_at, visit_id) FROM stats_lists GROUP BY team_url)
    QUALIFY player_pos = max(player_pos) OVER (PARTITION BY team_url, player_name))
SELECT squads.*, visit_id IS NOT NULL AS matched, {", ".join(SEASON_STAT_FIELDS)}
FROM squads LEFT JOIN figures USING (team_url, player_name)
"""

NESTED_SQUADS = f"""
WITH squads AS (
    SELECT team_url, list(player_name ORDER BY row_pos) AS names FROM {SQUAD_MEMBERS}
    WHERE player_name <> '' GROUP BY team_url)
SELECT team_url, concat_ws('_', league_name, country_name, season) AS league_key,
       row_number() OVER (PARTITION BY league_key ORDER BY doc_id, pos) - 1 AS team_pos, team_name,
       coalesce(names, []) AS player_names
FROM {DEDUPLICATED_TEAMS} LEFT JOIN squads USING (team_url)
WHERE country_name <> '' AND league_name <> '' AND season IS NOT NULL
"""
