"""DuckDB SQL definitions of the warehouse tables and their summaries."""

from pitchside.entities.entities_sql import (
    CURRENT_PLAYERS,
    TEAM_KEY,
    TYPED_LEAGUES,
    TYPED_TEAMS,
)
from pitchside.functions.notations_sql import date, map_columns, strip
from pitchside.schemas import PROFILE_FIELDS, SEASON_STAT_FIELDS


def _truncate_to_int(name: str) -> str:
    return f"try_cast(trunc({name}) AS INTEGER)"


_PLAYER_STRING_FIELDS = (
    "player_name",
    "player_position",
    "nationality",
    "current_club",
    "foot",
    "signed_from",
)
_TEAM_COLUMNS = "league_id, team_name, season, squad_size, avg_age, foreigners_num, avg_market, total_market, team_url"

_WAREHOUSE_CTES = f"""
WITH countries AS (
    SELECT country_id, min({strip("country_name")}) AS country_name FROM country_list
    WHERE country_id IS NOT NULL AND length({strip("country_name")}) BETWEEN 1 AND 50 GROUP BY country_id),
offered_leagues AS (SELECT * REPLACE ({map_columns(["club_num", "player_num"], _truncate_to_int)}) FROM {TYPED_LEAGUES}),
first_leagues AS (
    SELECT * FROM offered_leagues
    JOIN (SELECT country_name, min(country_id) AS country_id FROM countries GROUP BY ALL) USING (country_name)
    WHERE length(league_name) BETWEEN 1 AND 30 AND {strip("league_url")} <> '' AND length(league_url) <= 255
      AND club_num NOTNULL AND player_num NOTNULL AND total_value NOTNULL
    QUALIFY row_number() OVER (PARTITION BY league_url ORDER BY doc_id, pos) = 1),
leagues AS (SELECT *, row_number() OVER (ORDER BY doc_id, pos) - 1 AS league_id FROM first_leagues),
offered_teams AS (SELECT * REPLACE ({map_columns(["squad_size", "avg_age", "foreigners_num"], _truncate_to_int)}) FROM {TYPED_TEAMS}),
first_teams AS (
    SELECT * FROM offered_teams
    JOIN (SELECT country_name, league_name, min(league_id) AS league_id FROM leagues GROUP BY ALL)
    USING (country_name, league_name)
    WHERE season NOTNULL AND squad_size NOTNULL AND avg_age NOTNULL AND foreigners_num NOTNULL
      AND avg_market NOTNULL AND total_market NOTNULL AND length(team_name) BETWEEN 1 AND 30
      AND length(team_url) <= 255 AND {strip("team_url")} <> '' AND team_url <> 'empty string'
    QUALIFY row_number() OVER (PARTITION BY team_url ORDER BY doc_id, pos) = 1),
teams AS (SELECT *, row_number() OVER (ORDER BY doc_id, pos) - 1 AS team_id FROM first_teams),
offered_players AS (
    SELECT * REPLACE ({map_columns(_PLAYER_STRING_FIELDS, strip)}, {map_columns(["date_of_birth", "joined_date"], date)})
    FROM {CURRENT_PLAYERS}),
players AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, pos, player_pos) - 1 AS player_id
    FROM offered_players JOIN (SELECT {TEAM_KEY}, min(team_id) AS team_id FROM teams GROUP BY ALL) USING ({TEAM_KEY})
    WHERE length(player_name) BETWEEN 1 AND 50 AND length(player_position) <= 20 AND length(foot) <= 10
      AND length(nationality) <= 50 AND length(current_club) <= 50 AND length(signed_from) <= 50
      AND date_of_birth NOTNULL AND height_cm NOTNULL AND market_value NOTNULL)
"""

LOADED_COUNTRIES_SQL = f"{_WAREHOUSE_CTES} SELECT * FROM countries"

LOADED_LEAGUES_SQL = f"""{_WAREHOUSE_CTES}
SELECT league_id, league_name, country_id, league_url, club_num, player_num, total_value FROM leagues
"""

LOADED_TEAMS_SQL = f"{_WAREHOUSE_CTES} SELECT team_id, {_TEAM_COLUMNS} FROM teams"

LOADED_PLAYERS_SQL = f"""{_WAREHOUSE_CTES}
SELECT player_id, team_id, season, {", ".join(PROFILE_FIELDS)}, {map_columns(SEASON_STAT_FIELDS, "{}::DOUBLE".format)} FROM players
"""

APPENDED_TEAMS_SQL = f"""{_WAREHOUSE_CTES}
SELECT row_number() OVER (ORDER BY greatest(season, 2021), doc_id, pos) - 1 AS team_id, {_TEAM_COLUMNS} FROM teams
"""

LOAD_AUDIT_SQL = f"""{_WAREHOUSE_CTES}
SELECT table_name, offered AS input_rows, loaded AS loaded_rows, offered - loaded AS rejected_rows,
       column_count, parents, value_sum
FROM (
    SELECT 'countries' AS table_name, (SELECT count(*) FROM country_list) AS offered, count(*) AS loaded,
           2 AS column_count, NULL AS parents, NULL AS value_sum FROM countries
    UNION ALL SELECT 'leagues', (SELECT count(*) FROM offered_leagues), count(*), 7,
                     count(DISTINCT country_id), coalesce(sum(total_value), 0) FROM leagues
    UNION ALL SELECT 'teams', (SELECT count(*) FROM offered_teams), count(*), 10,
                     count(DISTINCT league_id), coalesce(sum(total_market), 0) FROM teams
    UNION ALL SELECT 'players', (SELECT count(*) FROM offered_players), count(*), 25,
                     count(DISTINCT team_id), coalesce(sum(market_value), 0) FROM players)
"""

PUBLISHED_TABLES_SQL = _WAREHOUSE_CTES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS stored_rows, max({entity}_id) AS max_id,
               coalesce(sum(length({entity}_name)), 0)::BIGINT AS name_chars FROM {table}"""
    for table, entity in {
        "countries": "country",
        "leagues": "league",
        "teams": "team",
        "players": "player",
    }.items()
)
