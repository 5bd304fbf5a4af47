"""DuckDB reference queries for the market analytics jobs."""

from pitchside.entities.entities_sql import (
    CURRENT_TEAMS,
    DEDUPLICATED_TEAMS,
    SQUAD_MEMBERS,
    SQUAD_VALUE,
)
from pitchside.functions.notations_sql import (
    bare,
    parse_birth_date,
    date,
    is_not_blank,
    number,
    strip,
    value,
)
from pitchside.operators.statistics_sql import PEARSON_R, average_rank_sql

_LEAGUE_SEASON_KEY = "country_name, league_name, season"
_MEMBERS = f"(SELECT *, {value('value_text')} AS worth FROM {SQUAD_MEMBERS})"

VALUE_TOTALS = f"""
SELECT CASE grouping({_LEAGUE_SEASON_KEY}) WHEN 0 THEN 'season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' ELSE 'all' END
       AS level, {_LEAGUE_SEASON_KEY}, count(*) AS teams,
       coalesce(sum(squad_size), 0) AS players, coalesce(sum(total_market), 0) AS total_market
FROM {DEDUPLICATED_TEAMS} GROUP BY ROLLUP ({_LEAGUE_SEASON_KEY})
"""

MOST_VALUABLE_PLAYERS = f"""
SELECT {_LEAGUE_SEASON_KEY},
       (row_number() OVER (PARTITION BY {_LEAGUE_SEASON_KEY} ORDER BY worth DESC, team_url, row_pos))::INTEGER AS place,
       player_name, player_position, team_url, worth AS market_value
FROM {_MEMBERS}
WHERE country_name NOTNULL AND league_name NOTNULL AND season NOTNULL AND player_name <> '' AND worth > 0
QUALIFY place <= 10
"""

CLUB_VALUE_CHANGES = f"""
WITH seasons AS (
    SELECT left(team_url, -length('/' || season)) AS club_url, season, total_market
    FROM {DEDUPLICATED_TEAMS} WHERE ends_with(team_url, '/' || season))
SELECT this.*, earlier.total_market AS previous_market, this.total_market - previous_market AS value_change,
       100 * value_change / nullif(previous_market, 0) AS change_pct
FROM seasons AS this
LEFT JOIN seasons AS earlier ON earlier.club_url = this.club_url AND earlier.season = this.season - 1
"""

SIGNINGS_BY_SOURCE = f"""
SELECT source AS signed_from, country_name, league_name, count(*) AS signings, count(DISTINCT team_url) AS teams,
       coalesce(sum(worth), 0) AS market_value, max(joined) AS last_joined
FROM (SELECT *, {strip("signed_from")} AS source, {date("joined_text")} AS joined FROM {_MEMBERS})
WHERE joined BETWEEN make_date(season, 7, 1) AND make_date(season + 1, 6, 30)
  AND source <> '' AND country_name <> '' AND league_name <> ''
GROUP BY source, country_name, league_name
"""

NATIONALITY_SHARES = f"""
WITH members AS (
    SELECT country_name, league_name, list_distinct([{bare("flag")} FOR flag IN flags]) AS held
    FROM {SQUAD_MEMBERS} WHERE country_name <> '' AND league_name <> ''),
taken AS (SELECT *, count(*) OVER (PARTITION BY country_name, league_name) AS size FROM members WHERE len(held) > 0)
SELECT country_name, league_name, nationality, count(*) AS players, sum(1 / len(held)) AS weight,
       weight / size AS share, nationality <> country_name AS is_foreign
FROM (SELECT *, unnest(held) AS nationality FROM taken) GROUP BY country_name, league_name, nationality, size
"""

CAREERS = f"""
SELECT player_name, date_of_birth, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(DISTINCT regexp_replace(team_url, '/[^/]*$', '')) AS clubs,
       max(worth) AS peak_value, first(team_url ORDER BY season DESC, team_url) AS last_team_url
FROM (SELECT *, {parse_birth_date("birth_text")} AS date_of_birth FROM {_MEMBERS})
WHERE {is_not_blank("player_name")} AND date_of_birth IS NOT NULL AND season IS NOT NULL
GROUP BY player_name, date_of_birth
"""

VALUE_POSITION_CORRELATION = f"""
WITH measured AS (SELECT *, {SQUAD_VALUE} AS worth, {number("table_position")} AS place FROM {CURRENT_TEAMS}),
ranked AS (
    SELECT {_LEAGUE_SEASON_KEY}, {average_rank_sql("worth", _LEAGUE_SEASON_KEY)} AS x, {average_rank_sql("place", _LEAGUE_SEASON_KEY)} AS y
    FROM measured WHERE worth IS NOT NULL AND place IS NOT NULL)
SELECT {_LEAGUE_SEASON_KEY}, count(*) AS teams, if(count(*) >= 3, round({PEARSON_R}, 9), NULL) AS rho
FROM ranked GROUP BY {_LEAGUE_SEASON_KEY}
"""
