"""DuckDB reference queries for the cleaning jobs."""

from pitchside.entities.entities_sql import (
    IS_COMPLETE,
    LEAGUE_ENTRIES,
    TEAM_ENTRIES,
    TYPED_TEAMS,
)
from pitchside.functions.notations_sql import map_columns, is_not_blank, strip
from pitchside.schemas import LEAGUE_FIELDS, TEAM_FIELDS

_FIRST_EMPTY_FIELD = (
    "CASE "
    + " ".join(
        f"WHEN coalesce({name}, '') = '' THEN '{name}'" for name in LEAGUE_FIELDS
    )
    + " END"
)

LEAGUE_VALIDATION_RESULTS = f"""
WITH judged AS (
    SELECT *, CASE WHEN country_name IS NULL THEN 'no_country'
                   WHEN {_FIRST_EMPTY_FIELD} IS NOT NULL THEN 'missing_field'
                   WHEN NOT {is_not_blank("league_name")} THEN 'blank_name' END AS fault,
           {_FIRST_EMPTY_FIELD} AS first_empty
    FROM {LEAGUE_ENTRIES})
SELECT doc_id, pos, {strip("league_name")} AS league_name, league_url,
       coalesce(fault, if(row_number() OVER (PARTITION BY fault, league_url ORDER BY doc_id, pos) = 1,
                          'kept', 'duplicate_url')) AS verdict,
       if(fault = 'missing_field', first_empty, NULL) AS missing_field
FROM judged
"""


def _clean_field_sql(name: str) -> str:
    filled_expr = f"coalesce(nullif({name}, ''), 'empty string')"
    return filled_expr if name == "team_url" else strip(filled_expr)


CLEANED_TEAMS = f"""
WITH cleaned AS (
    SELECT doc_id, pos, country_name, league_name, season, {map_columns(TEAM_FIELDS, _clean_field_sql)}
    FROM {TEAM_ENTRIES} WHERE country_name IS NOT NULL AND league_name IS NOT NULL AND season IS NOT NULL),
staying AS (
    SELECT * FROM cleaned
    QUALIFY team_url = 'empty string' OR row_number() OVER (PARTITION BY team_url ORDER BY doc_id, pos) = 1)
SELECT doc_id, pos, (row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1)::INTEGER AS new_pos,
       * EXCLUDE (doc_id, pos)
FROM staying
"""

TYPED_TEAM_METRICS = f"""
SELECT doc_id, pos, country_name, league_name, season, {", ".join(TEAM_FIELDS)}, {IS_COMPLETE} AS complete
FROM {TYPED_TEAMS}
"""

ROUTED_RECORDS = f"""
WITH docs AS (
    SELECT 'leagues' AS kind, doc_id, country_name NOTNULL AND leagues NOTNULL AS passed, len(leagues) AS listed
    FROM league_docs
    UNION ALL
    SELECT 'teams', doc_id,
           country_name NOTNULL AND league_name NOTNULL AND season NOTNULL AND coalesce(len(teams), 0) > 0, len(teams)
    FROM team_docs
    UNION ALL SELECT 'details', doc_id, true, len(teams) FROM detail_docs),
kept AS (
    SELECT 'leagues' AS kind, doc_id, count(*) AS n FROM ({LEAGUE_VALIDATION_RESULTS}) WHERE verdict = 'kept' GROUP BY doc_id
    UNION ALL SELECT 'teams', doc_id, count(*) FROM ({CLEANED_TEAMS}) GROUP BY doc_id
    UNION ALL SELECT 'details', doc_id, len(teams) FROM detail_docs)
SELECT kind, doc_id, passed, coalesce(listed, 0)::INTEGER AS entries_in, coalesce(n, 0)::INTEGER AS entries_out
FROM docs LEFT JOIN kept USING (kind, doc_id)
"""
