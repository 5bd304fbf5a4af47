"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from pitchside.entities.entities_sql import (
    FETCHES,
    LEAGUE_ENTRIES,
    SQUAD_MEMBERS,
    STATS_PLAYERS,
    TYPED_TEAMS,
    long,
)
from pitchside.functions.notations_sql import (
    map_columns,
    is_not_blank,
    metric,
    strip,
    value,
)
from pitchside.operators.statistics_sql import STD
from pitchside.schemas import LEAGUE_FIELDS, LEAGUE_METRICS, TEAM_METRICS

FIRST_VALID_LEAGUES_SQL = f"""
SELECT league_url, doc_id, pos, country_name, {strip("league_name")} AS league_name, {map_columns(LEAGUE_METRICS, metric)},
       count(*) OVER (PARTITION BY league_url) AS times_seen
FROM (SELECT * FROM {LEAGUE_ENTRIES}
      WHERE country_name IS NOT NULL AND {is_not_blank("league_name")} AND '' NOT IN ({", ".join(LEAGUE_FIELDS)}))
QUALIFY row_number() OVER (PARTITION BY league_url ORDER BY doc_id, pos) = 1
"""

RUNNING_LEAGUE_STATS_SQL = f"""
WITH teams AS {TYPED_TEAMS}
SELECT league_name, metric, count(*) AS n, avg(v) AS mean, {STD} AS std, min(v) AS minimum, max(v) AS maximum
FROM {long("teams", TEAM_METRICS)} WHERE league_name IS NOT NULL AND v IS NOT NULL GROUP BY league_name, metric
"""

HOURLY_FETCHES_SQL = f"""
SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, coalesce(kind, 'other') AS kind,
       count(*) AS fetches, count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status BETWEEN 300 AND 399) AS redirects, fetches - ok - redirects AS failures
FROM {FETCHES} GROUP BY 1, 2
"""

CURRENT_SQUADS_SQL = f"""
SELECT team_url, row_pos, visit_id, fetched_at, player_name, player_position, {value("value_text")} AS market_value
FROM {SQUAD_MEMBERS}
"""

JOINED_PLAYERS_SQL = f"""
WITH figures AS (
    SELECT * FROM {STATS_PLAYERS} QUALIFY player_pos = max(player_pos) OVER (PARTITION BY visit_id, player_name))
SELECT squads.visit_id, row_pos, squads.team_url, figures.player_name, {value("value_text")} AS market_value,
       appearance, goals, assists, minutes_played
FROM (SELECT DISTINCT * FROM squad_rows) AS squads
JOIN figures ON figures.visit_id = squads.visit_id AND figures.player_name = {strip("squads.player_name")}
WHERE epoch_us(figures.fetched_at) - epoch_us(squads.fetched_at) BETWEEN 0 AND 3600000000
"""
