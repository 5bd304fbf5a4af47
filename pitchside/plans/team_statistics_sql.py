"""DuckDB SQL reference queries for the team statistics. Hypothesis tests are omitted as DuckDB has no beta function."""

from pitchside.entities.entities_sql import TYPED_TEAMS, long
from pitchside.operators.statistics_sql import STD, iqr_fences_sql, average_rank_sql
from pitchside.schemas import TEAM_METRICS

LEAGUE_COMPARISON_SQL = f"""
WITH teams AS {TYPED_TEAMS}
SELECT league_name, metric, count(v) AS n, avg(v) AS mean, median(v) AS median, {STD} AS std
FROM {long("teams", ["avg_market", "foreigners_num", "squad_size", "avg_age"])}
WHERE league_name IS NOT NULL GROUP BY league_name, metric
"""

TEAM_OUTLIERS_SQL = f"""
WITH teams AS {TYPED_TEAMS}
SELECT metric, doc_id, pos, team_name, league_name, v AS figure,
       lower_fence::DOUBLE AS lower_fence, upper_fence::DOUBLE AS upper_fence, side
FROM {iqr_fences_sql(long("teams", TEAM_METRICS), "metric")} WHERE side IS NOT NULL
"""

VALUE_RANKS_SQL = f"""
SELECT doc_id, pos, avg_market, total_market,
       {average_rank_sql("avg_market")} AS avg_market_rank, {average_rank_sql("total_market")} AS total_market_rank
FROM {TYPED_TEAMS} WHERE avg_market IS NOT NULL AND total_market IS NOT NULL
"""
