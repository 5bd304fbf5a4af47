"""DuckDB reference queries for the exact player statistics."""

from pitchside.entities.entities_sql import CURRENT_PLAYERS, SQUAD_MEMBERS, long
from pitchside.functions.notations_sql import strip, value
from pitchside.operators.statistics_sql import PEARSON_R, profile_sql
from pitchside.schemas import PLAYER_NUMERIC_FIELDS

PLAYER_PROFILE = f"""
WITH players AS ({CURRENT_PLAYERS} UNION ALL BY NAME SELECT NULL AS age)
SELECT metric AS field, * EXCLUDE (metric) FROM {profile_sql(long("players", PLAYER_NUMERIC_FIELDS))}
"""

PLAYER_CORRELATION_MATRIX = f"""
WITH players AS (
    SELECT *, row_number() OVER () AS player FROM ({CURRENT_PLAYERS} UNION ALL BY NAME SELECT NULL AS age)),
cells AS MATERIALIZED (SELECT player, metric, v FROM players UNPIVOT INCLUDE NULLS (v FOR metric IN {PLAYER_NUMERIC_FIELDS}))
SELECT x_field, y_field, count(x) AS n, {PEARSON_R} AS r
FROM (SELECT a.metric AS x_field, b.metric AS y_field, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
      FROM cells AS a JOIN cells AS b USING (player))
GROUP BY x_field, y_field
"""

CATEGORY_COUNTS = f"""
WITH current_players AS {CURRENT_PLAYERS}
SELECT metric AS field, {strip("v")} AS category, count(*) AS players,
       row_number() OVER (PARTITION BY field ORDER BY players DESC, category) AS count_order,
       row_number() OVER (PARTITION BY field ORDER BY category) AS sort_order
FROM {long("current_players", ["player_position", "foot", "nationality", "current_club", "signed_from"])}
WHERE v IS NOT NULL GROUP BY field, category
"""

_QUANTILES = ", ".join(
    f"quantile_cont(v, {percent / 100}) AS p{percent}"
    for percent in (10, 25, 50, 75, 90, 99)
)

VALUE_QUANTILES = f"""
SELECT league_name, count(*) AS n, {_QUANTILES}
FROM (SELECT league_name, {value("value_text")} AS v FROM {SQUAD_MEMBERS})
WHERE league_name IS NOT NULL AND v > 0 GROUP BY league_name
"""
