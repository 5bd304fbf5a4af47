"""DuckDB SQL reference query for the team z-scores."""

from pitchside.entities.entities_sql import COMPLETE_TEAMS
from pitchside.schemas import TEAM_METRICS

_Z_SCORE_COLUMNS = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in TEAM_METRICS
)

TEAM_Z_SCORES = f"SELECT doc_id, pos, {_Z_SCORE_COLUMNS} FROM {COMPLETE_TEAMS}"
