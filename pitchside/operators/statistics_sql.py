"""DuckDB statistical aggregates over column ``v``, or columns ``x`` and ``y``, shared by the jobs' reference queries."""

from pitchside.functions.notations_sql import exact

STD = "CASE WHEN count(v) < 2 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE stddev_samp(v) END"
SKEWNESS = (
    "CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END"
)
QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
PEARSON_R = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def profile_sql(relation: str) -> str:
    """Build a subquery that returns one row of descriptive statistics per ``metric``."""
    return f"""(
        SELECT metric, count(v) AS n, avg(v) AS mean, {STD} AS std, min(v) AS minimum, {QUARTILES},
               max(v) AS maximum, max(v) - min(v) AS value_range, first(v ORDER BY times DESC, v) AS mode,
               {SKEWNESS} AS skewness
        FROM (SELECT metric, v::DOUBLE AS v, count(v) OVER (PARTITION BY metric, v) AS times FROM {relation})
        GROUP BY metric)"""


def iqr_fences_sql(relation: str, partition_by: str) -> str:
    """Build a subquery of non-null values with their group's IQR fences. ``side`` marks low and high outliers."""
    return f"""(
        WITH quartiles AS (
            SELECT *, {exact("v")} AS exact_v, quantile_cont(exact_v, [0.25, 0.75]) OVER (PARTITION BY {partition_by}) AS q
            FROM {relation} WHERE v IS NOT NULL)
        SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
               CASE WHEN exact_v < lower_fence THEN 'low' WHEN exact_v > upper_fence THEN 'high' END AS side
        FROM quartiles)"""


def average_rank_sql(value: str, partition_by: str = "NULL") -> str:
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + (count(*) OVER (PARTITION BY {partition_by}, {value}) - 1) / 2"
