"""DuckDB reference queries for the chart tables that do not involve random sampling."""

from itertools import combinations, product

from pitchside.entities.entities_sql import (
    COMPLETE_TEAMS,
    DEDUPLICATED_LEAGUES,
    TYPED_LEAGUES,
    TYPED_TEAMS,
    long,
    unpivot_pairs,
)
from pitchside.functions.notations_sql import bare, map_columns, exact
from pitchside.operators.statistics_sql import PEARSON_R, QUARTILES, STD, iqr_fences_sql
from pitchside.schemas import LEAGUE_METRICS, TEAM_METRICS

_METRIC_PAIRS = list(product(TEAM_METRICS[:3], TEAM_METRICS[3:]))

_METRIC_VALUES_CTE = f"""
WITH leagues AS {TYPED_LEAGUES}, teams AS {TYPED_TEAMS},
all_values AS (
    SELECT 'leagues' AS dataset, metric, v FROM {long("leagues", LEAGUE_METRICS)} WHERE v IS NOT NULL
    UNION ALL SELECT 'teams', metric, v FROM {long("teams", TEAM_METRICS)} WHERE v IS NOT NULL)"""

_BOX_PLOT_AGGREGATES = f"""{QUARTILES},
       least(q1, min(v) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(v) FILTER (side IS NULL)) AS whisker_high, count(side) AS outliers"""


def _bin_index_sql(value: str, low: str, high: str, num_bins: int) -> str:
    """Build the bin index expression, using integer division to avoid floating-point rounding errors."""
    value, low, high = (
        f"({exact(expr)} * 100000000)::HUGEINT" for expr in (value, low, high)
    )
    return f"least(coalesce(({value} - {low}) * {num_bins} // nullif({high} - {low}, 0), 0), {num_bins - 1})::INTEGER"


HISTOGRAMS = f"""{_METRIC_VALUES_CTE},
ranges AS (
    SELECT dataset, metric, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low, max(v) + margin AS high
    FROM all_values GROUP BY dataset, metric),
counts AS (
    SELECT metric, {_bin_index_sql("v", "low", "high", 10)} AS bin, count(*) AS n
    FROM all_values JOIN ranges USING (metric) GROUP BY ALL)
SELECT dataset, metric, bin, low + (high - low) * bin / 10 AS lower_edge,
       low + (high - low) * (bin + 1) / 10 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (metric, bin)
"""

DENSITY_CURVES = f"""{_METRIC_VALUES_CTE},
curves AS (
    SELECT dataset, metric, count(*) AS n, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(n, -0.2) AS h
    FROM all_values GROUP BY dataset, metric HAVING low < high),
grid AS (
    SELECT *, low - cut * h + (high - low + 2 * cut * h) * point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM (SELECT *, unnest([0, 3]) AS cut FROM curves))),
heights AS (
    SELECT grid.*, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN all_values USING (dataset, metric) GROUP BY ALL)
SELECT dataset, metric, cut, point, x, if(height < 1e-100, 0, height) AS density,
       density * n * (high - low) / 10 AS scaled
FROM heights
"""

METRIC_BOX_PLOTS = f"""{_METRIC_VALUES_CTE}
SELECT dataset, metric, count(*) AS n, avg(v) AS mean, {_BOX_PLOT_AGGREGATES}
FROM {iqr_fences_sql("all_values", "metric")} GROUP BY dataset, metric
"""

LEAGUE_BOX_PLOTS = f"""
WITH totals AS (SELECT league_name, total_market AS v FROM {TYPED_TEAMS} WHERE league_name IS NOT NULL)
SELECT league_name, count(*) AS n, {_BOX_PLOT_AGGREGATES} FROM {iqr_fences_sql("totals", "league_name")} GROUP BY league_name
"""

MEAN_BARS = f"""
WITH leagues AS {TYPED_LEAGUES}
SELECT league_name, metric, count(*) AS n, avg(v) AS mean,
       mean - 1.96 * {STD} / sqrt(n) AS ci_low, mean + 1.96 * {STD} / sqrt(n) AS ci_high
FROM {long("leagues", LEAGUE_METRICS)} WHERE league_name <> '' AND v IS NOT NULL GROUP BY league_name, metric
"""

PIE_SLICES = f"""
WITH labels AS (SELECT league_url, min({bare("display_name")}) AS shown FROM league_labels GROUP BY league_url)
SELECT league_url, coalesce(shown, league_name) AS label,
       100 * player_num / nullif(sum(player_num) OVER (), 0) AS player_pct,
       100 * total_value / nullif(sum(total_value) OVER (), 0) AS value_pct,
       round(player_pct::DECIMAL(30, 12), 1) || '%' AS player_text,
       round(value_pct::DECIMAL(30, 12), 1) || '%' AS value_text
FROM {DEDUPLICATED_LEAGUES} LEFT JOIN labels USING (league_url)
"""

LEAGUE_POINTS = f"""
WITH leagues AS {TYPED_LEAGUES}
SELECT doc_id, pos, metric AS x_metric, nullif(league_name, '') AS label, v AS x, total_value AS y
FROM {long("leagues", ["club_num", "player_num"])} WHERE v IS NOT NULL AND total_value IS NOT NULL
"""

TREND_LINES = f"""
WITH teams AS {TYPED_TEAMS}
SELECT x_metric, y_metric, count(x) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept, min(x) AS x_min, max(x) AS x_max
FROM {unpivot_pairs("teams", [*_METRIC_PAIRS, ("avg_market", "total_market")])} GROUP BY x_metric, y_metric
"""

TREND_BANDS = f"""
WITH teams AS {TYPED_TEAMS},
lines AS (
    SELECT x_metric, y_metric, count(x) AS n, min(x) AS low, max(x) AS high, avg(x) AS centre, regr_sxx(y, x) AS sxx,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           greatest(regr_syy(y, x) - slope * regr_sxy(y, x), 0) AS residual
    FROM {unpivot_pairs("teams", _METRIC_PAIRS)} GROUP BY x_metric, y_metric HAVING n >= 3 AND low < high),
grid AS (
    SELECT *, low + (high - low) * point / 99 AS x, intercept + slope * x AS fitted,
           1.96 * sqrt(residual / (n - 2) * (1 / n + pow(x - centre, 2) / sxx)) AS margin
    FROM (SELECT *, unnest(range(100))::INTEGER AS point FROM lines))
SELECT x_metric, y_metric, point, x, fitted, fitted - margin AS band_low, fitted + margin AS band_high FROM grid
"""

HEAT_MAPS = f"WITH leagues AS {TYPED_LEAGUES}, teams AS {TYPED_TEAMS} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, x_metric, y_metric, count(x) AS n, {PEARSON_R} AS r
        FROM {unpivot_pairs(dataset, list(product(metrics, repeat=2)))} GROUP BY x_metric, y_metric"""
    for dataset, metrics in {"leagues": LEAGUE_METRICS, "teams": TEAM_METRICS}.items()
)

PAIR_GRID_POINTS = f"WITH teams AS {TYPED_TEAMS} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x_metric, '{y}' AS y_metric, doc_id, pos, {x} AS x, {y} AS y FROM teams WHERE x + y IS NOT NULL"
    for x, y in combinations(TEAM_METRICS, 2)
)

_GRID_BINS = map_columns(
    TEAM_METRICS,
    lambda name: _bin_index_sql(
        name, f"min({name}) OVER ()", f"max({name}) OVER ()", 50
    ),
)

PAIR_GRID_COUNTS = f"""
WITH binned AS (SELECT {_GRID_BINS} FROM {COMPLETE_TEAMS})
SELECT x_metric, y_metric, x::INTEGER AS x_bin, y::INTEGER AS y_bin, count(*) AS n
FROM {unpivot_pairs("binned", list(combinations(TEAM_METRICS, 2)))} WHERE x IS NOT NULL GROUP BY ALL
"""
