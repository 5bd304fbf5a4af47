"""Transformations shared by league and team records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.numbers import parse_metric
from pitchside.functions.text import strip_text
from pitchside.operators.joins import sort_merge_join
from pitchside.operators.reshape import evaluate_once, collect_nested
from pitchside.operators.screening import filter_accepted
from pitchside.schemas import LEAGUE_METRICS, TEAM_METRICS

_NAME_COLUMNS = (
    "country_name",
    "league_name",
    "team_name",
    "player_name",
    "player_position",
)


def strip_names(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Strip any country, league, team, player and position name columns in ``subset`` (default: all of ``df``)."""
    columns = df.columns if subset is None else subset
    return df.withColumns(
        {name: strip_text(name) for name in _NAME_COLUMNS if name in columns}
    )


def parse_metric_columns(df: DataFrame) -> DataFrame:
    """Parse any league and team metric columns in ``df`` as doubles. Unparseable values become null."""
    metrics = [name for name in (*LEAGUE_METRICS, *TEAM_METRICS) if name in df.columns]
    return evaluate_once(df, {name: parse_metric(name) for name in metrics})


def with_valid_entries(
    docs: DataFrame, validated: DataFrame, column: str, fields: Sequence[str]
) -> DataFrame:
    """Rebuild the array ``column`` of ``docs`` from the accepted entries, in order. It is empty if there are none."""
    nested_entries = collect_nested(
        filter_accepted(validated), ["doc_id"], "pos", column, fields
    )
    return sort_merge_join(
        docs.drop(column), nested_entries, "doc_id", "left"
    ).withColumn(column, F.coalesce(column, F.array()))
