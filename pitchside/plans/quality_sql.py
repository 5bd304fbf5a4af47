"""DuckDB SQL reference queries for the data quality checks."""

from pitchside.entities.entities_sql import (
    CURRENT_PLAYERS,
    CURRENT_TEAMS,
    DETAIL_ENTRIES,
    DEDUPLICATED_LEAGUES,
    DEDUPLICATED_TEAMS,
    TEAM_KEY,
    SQUAD_MEMBERS,
    TYPED_LEAGUES,
    TYPED_TEAMS,
)
from pitchside.functions.notations_sql import date, edits, normalize_name, strip, value
from pitchside.schemas import (
    LEAGUE_METRICS,
    PLAYER_FIELDS,
    SEASON_STAT_FIELDS,
    TEAM_METRICS,
)

# NOT NULL columns of each table, mapped to their maximum length (None for non-string columns).
_REQUIRED_COLUMNS = {
    "leagues": {"league_name": 30, "league_url": 255, **dict.fromkeys(LEAGUE_METRICS)},
    "teams": {
        "team_name": 30,
        "team_url": 255,
        **dict.fromkeys(["season", *TEAM_METRICS]),
    },
    "players": {
        **dict.fromkeys(
            ["player_name", "nationality", "current_club", "signed_from"], 50
        ),
        "player_position": 20,
        "foot": 10,
        **dict.fromkeys(["date_of_birth", "height_cm", "market_value"]),
    },
}

COLUMN_VIOLATIONS = f"""
WITH leagues AS (SELECT *, NULL::INTEGER AS player_pos FROM {TYPED_LEAGUES}),
teams AS (SELECT *, NULL::INTEGER AS player_pos FROM {TYPED_TEAMS}),
players AS (SELECT * REPLACE ({date("date_of_birth")} AS date_of_birth) FROM {CURRENT_PLAYERS})
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, doc_id, pos, player_pos, '{name}' AS column_name,
               if({name} IS NULL, 'not_null', 'too_long') AS violation
        FROM {table} WHERE {name} IS NULL OR {f"length({strip(name)}) > {max_length}" if max_length else "false"}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for name, max_length in columns.items()
)

KEY_VIOLATIONS = f"""
SELECT source, key_text, if(key_text IS NULL, 'null_key', 'repeated') AS violation, count(*) AS occurrences
FROM (SELECT 'countries' AS source, country_id::VARCHAR AS key_text FROM country_list
      UNION ALL SELECT 'leagues', league_url FROM {TYPED_LEAGUES}
      UNION ALL SELECT 'teams', team_url FROM {TYPED_TEAMS}
      UNION ALL SELECT 'squad_rows', visit_id || ':' || row_pos FROM squad_rows)
GROUP BY source, key_text HAVING key_text IS NULL OR count(*) > 1
"""

ORPHANS = f"""
SELECT 'leagues' AS source, doc_id, pos, country_name AS parent_name
FROM {TYPED_LEAGUES} ANTI JOIN (SELECT {strip("country_name")} AS country_name FROM country_list) USING (country_name)
UNION ALL
SELECT 'teams', doc_id, pos, league_name FROM {TYPED_TEAMS} ANTI JOIN {TYPED_LEAGUES} USING (country_name, league_name)
UNION ALL
SELECT 'details', doc_id, pos, team_name FROM {DETAIL_ENTRIES} ANTI JOIN {TYPED_TEAMS} USING ({TEAM_KEY})
"""

SUGGESTED_TEAM_NAMES = f"""
WITH listed AS (SELECT DISTINCT {TEAM_KEY} FROM {TYPED_TEAMS}),
lost AS (SELECT {TEAM_KEY}, coalesce(len(players), 0) AS size FROM {CURRENT_TEAMS} ANTI JOIN listed USING ({TEAM_KEY})),
candidates AS (SELECT * RENAME (team_name AS candidate) FROM listed WHERE team_name NOT IN ('', 'empty string')),
nearest AS (
    SELECT *, {edits(normalize_name("team_name"), normalize_name("candidate"))} AS edits
    FROM lost LEFT JOIN candidates USING (country_name, league_name, season)
    QUALIFY rank() OVER (PARTITION BY {TEAM_KEY} ORDER BY edits) = 1)
SELECT {TEAM_KEY}, size AS players, min(candidate) AS suggested_name, edits AS distance,
       count(candidate) AS nearest_count
FROM nearest GROUP BY ALL
"""

JOIN_FANOUT = f"""
WITH squads AS (SELECT {TEAM_KEY}, coalesce(len(players), 0) AS size FROM {CURRENT_TEAMS})
SELECT team_name, count(DISTINCT (doc_id, pos)) AS team_entries,
       (SELECT sum(size) FROM squads AS s WHERE s.team_name = teams.team_name)::BIGINT AS players,
       sum(size)::BIGINT AS rows_by_name,
       sum(if(teams.season = squads.season AND teams.country_name = squads.country_name
              AND teams.league_name = squads.league_name, size, 0))::BIGINT AS rows_by_identity
FROM {TYPED_TEAMS} AS teams JOIN squads USING (team_name) GROUP BY team_name
"""


def _is_placeholder(name: str) -> str:
    if name in SEASON_STAT_FIELDS:
        return "false"
    if name in ("height_cm", "market_value"):
        return f"{name} = 0"
    return f"{strip(name)} IN ('', '-', 'empty string', '00-00-0000')"


MISSING_PLAYER_VALUES = f"WITH current_players AS {CURRENT_PLAYERS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count(*) AS players, count(*) - count({name}) AS null_count,
               count(*) FILTER ({_is_placeholder(name)}) AS placeholder_count,
               (null_count + placeholder_count) / nullif(count(*), 0) AS missing_share
        FROM current_players"""
    for name in PLAYER_FIELDS
)

LEAGUE_DISCREPANCIES = f"""
SELECT league_url, club_num, player_num, total_value, count(team_url) AS teams_found,
       coalesce(sum(squad_size), 0) AS players_found, coalesce(sum(total_market), 0) AS value_found,
       value_found - total_value AS value_gap
FROM {DEDUPLICATED_LEAGUES}
LEFT JOIN (SELECT * FROM {DEDUPLICATED_TEAMS} WHERE season = 2022) USING (country_name, league_name)
GROUP BY league_url, club_num, player_num, total_value
"""

SQUAD_DISCREPANCIES = f"""
SELECT team_url, doc_id IS NOT NULL AS listed, squad_size, total_market, count(*) AS players_found,
       coalesce(sum({value("value_text")}), 0) AS value_found,
       players_found - squad_size AS size_gap, value_found - total_market AS value_gap
FROM {SQUAD_MEMBERS} LEFT JOIN {DEDUPLICATED_TEAMS} USING (team_url)
GROUP BY team_url, doc_id, squad_size, total_market
"""
