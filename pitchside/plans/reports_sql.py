"""DuckDB SQL reference query for the league report."""

from itertools import product

from pitchside.entities.entities_sql import TYPED_LEAGUES, long, unpivot_pairs
from pitchside.operators.statistics_sql import PEARSON_R, iqr_fences_sql, profile_sql
from pitchside.schemas import LEAGUE_FIELDS, LEAGUE_METRICS

_MEASURES_BY_SECTION = {
    "describe": ["count", "mean", "std", "min", "q1", "median", "q3", "max"],
    "skewness": ["skew"],
    "range": ["min", "max", "range"],
    "summary": ["mean", "median", "mode", "std"],
}
_COLUMN_BY_MEASURE = {
    "count": "n",
    "min": "minimum",
    "max": "maximum",
    "range": "value_range",
    "skew": "skewness",
}

_PROFILE_UNIONS = " ".join(
    f"UNION ALL SELECT '{section}', metric, '{measure}', {_COLUMN_BY_MEASURE.get(measure, measure)} FROM profile"
    for section, measures in _MEASURES_BY_SECTION.items()
    for measure in measures
)
_NULL_COUNT_UNIONS = " ".join(
    f"UNION ALL SELECT 'nulls', '{name}', 'count', count(*) - count({name}) FROM leagues"
    for name in ("country_name", *LEAGUE_FIELDS)
)

LEAGUE_REPORT_METRICS = f"""
WITH leagues AS {TYPED_LEAGUES},
never_empty AS (FROM leagues UNION ALL BY NAME SELECT NULL AS club_num),
profile AS {profile_sql(long("never_empty", LEAGUE_METRICS))}
SELECT 'outliers' AS section, metric AS item, doc_id || ':' || pos AS measure, v AS figure
FROM {iqr_fences_sql(long("leagues", LEAGUE_METRICS), "metric")} WHERE side IS NOT NULL
UNION ALL
SELECT 'correlation', x_metric, y_metric, {PEARSON_R}
FROM {unpivot_pairs("leagues", list(product(LEAGUE_METRICS, repeat=2)))} GROUP BY x_metric, y_metric
{_PROFILE_UNIONS}
{_NULL_COUNT_UNIONS}
"""
