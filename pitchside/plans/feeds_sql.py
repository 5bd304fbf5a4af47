"""DuckDB reference queries for validating and parsing the JSON feed files."""

import json

from pitchside.entities.entities_sql import entries
from pitchside.functions.notations_sql import map_columns, is_not_blank, metric
from pitchside.schemas import (
    HEADER_FIELDS,
    JSON_FIELD_NAMES,
    LEAGUE_FIELDS,
    PLAYER_FIELDS,
    PLAYER_TYPES,
    TEAM_FIELDS,
    TEAM_METRICS,
)

_FILE_STATE = f"""
    CASE WHEN file_text IS NULL THEN 'missing' WHEN NOT {is_not_blank("file_text")} THEN 'empty'
         WHEN feed = 'countries' THEN 'ok' WHEN NOT json_valid(file_text) THEN 'malformed'
         WHEN json_type(file_text) = if(feed = 'details', 'OBJECT', 'ARRAY') THEN 'ok' ELSE 'malformed' END"""

_FILES = f"""(
    SELECT *, {_FILE_STATE} AS state, if(state = 'ok', file_text, NULL) AS document,
           if(feed = 'details', json_extract(document, '$.*'), json_extract(document, '$[*]')) AS record_texts
    FROM feed_files WHERE feed IN ('leagues', 'teams', 'details'))"""

_LEAGUE_SEASON_SCHEMA = {
    "country_name": "string",
    "league_name": "string",
    "season": "int",
}
_PLAYER_SCHEMA = {
    JSON_FIELD_NAMES.get(name, name): data_type.simpleString()
    for name, data_type in PLAYER_TYPES.items()
}


def _parse_records_sql(feed: str, schema: dict) -> str:
    return f"""(
        SELECT * EXCLUDE (record), record.*
        FROM (SELECT file_id, (generate_subscripts(record_texts, 1) - 1)::INTEGER AS record_pos,
                     unnest(json_keys(document)) AS league_key,
                     from_json(unnest(record_texts), '{json.dumps(schema)}') AS record
              FROM {_FILES} WHERE feed = '{feed}'))"""


_LEAGUES = _parse_records_sql(
    "leagues",
    {"country_name": "string", "leagues": [dict.fromkeys(LEAGUE_FIELDS, "string")]},
)
_TEAMS = _parse_records_sql(
    "teams", _LEAGUE_SEASON_SCHEMA | {"teams": [dict.fromkeys(TEAM_FIELDS, "string")]}
)
_DETAILS = _parse_records_sql(
    "details",
    _LEAGUE_SEASON_SCHEMA
    | {
        "teams": [
            dict.fromkeys(HEADER_FIELDS, "string") | {"players": [_PLAYER_SCHEMA]}
        ]
    },
)

FILE_STATES = f"""
SELECT file_id, feed, state, len(record_texts) AS records,
       if(state = 'ok', coalesce(list_sum([json_array_length(r, if(feed = 'leagues', 'leagues', 'teams'))
                                           FOR r IN record_texts]), 0), NULL)::BIGINT AS entries
FROM {_FILES}
"""

CORRUPT_DELIVERIES = f"""
SELECT file_id, {_FILE_STATE} AS state FROM delivered_files
WHERE feed IN ('countries', 'leagues', 'teams', 'details') AND state <> 'ok'
"""

DELIVERED_LEAGUES = f"""
SELECT file_id, record_pos, pos, country_name, {", ".join(LEAGUE_FIELDS)} FROM {entries(_LEAGUES, "leagues")}
"""

DELIVERED_TEAMS = f"""
SELECT file_id, record_pos, pos, country_name, league_name, season, team_name, team_url, {map_columns(TEAM_METRICS, metric)}
FROM {entries(_TEAMS, "teams")}
"""

DELIVERED_PLAYERS = f"""
SELECT file_id, league_key, pos, player_pos, country_name, league_name, season,
       {map_columns([*HEADER_FIELDS, *PLAYER_FIELDS], str)}
FROM {entries(entries(_DETAILS, "teams"), "players", "player_pos")}
"""
