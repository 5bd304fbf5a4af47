"""Parsing, deduplication and cleaning of team entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.entities.records import parse_metric_columns, strip_names
from pitchside.functions.text import UNKNOWN_TEXT, fill_missing, has_text, strip_text
from pitchside.operators.dedup import dedup_first
from pitchside.operators.reshape import flatten
from pitchside.operators.screening import reject_duplicates, apply_rules
from pitchside.schemas import FILE_ORDER_COLUMNS, TEAM_FIELDS, TEAM_METRICS


def team_entries(docs: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Explode records into one row per team, with the parent record's columns and the array index in ``pos``."""
    return flatten(docs, "teams", fields)


def parse_team_entries(
    docs: DataFrame,
    text_fields: Sequence[str] = (),
    metrics: Sequence[str] = TEAM_METRICS,
) -> DataFrame:
    """Return all entries with ``text_fields`` and with ``metrics`` parsed as numbers. Names are stripped."""
    return strip_names(
        parse_metric_columns(team_entries(strip_names(docs), [*text_fields, *metrics])),
        text_fields,
    )


def get_complete_teams(docs: DataFrame, text_fields: Sequence[str] = ()) -> DataFrame:
    """Return the parsed entries in which all five metrics are non-null."""
    return parse_team_entries(docs, text_fields).dropna(subset=TEAM_METRICS)


def has_team_url() -> Column:
    return has_text("team_url") & (F.col("team_url") != UNKNOWN_TEXT)


def deduplicate_teams(docs: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Keep the first entry for each ``team_url`` that is not blank or a placeholder. ``fields`` remain strings."""
    return dedup_first(
        team_entries(docs, ["team_url", *fields]).filter(has_team_url()),
        ["team_url"],
        FILE_ORDER_COLUMNS,
    )


def get_reported_totals(docs: DataFrame) -> DataFrame:
    """Return deduplicated teams with ``squad_size`` and ``total_market`` parsed as numbers. Names are stripped."""
    return strip_names(
        parse_metric_columns(deduplicate_teams(docs, ["squad_size", "total_market"]))
    )


def has_league_context() -> Column:
    """Return whether a record's country, league and season are non-null. Empty strings are allowed."""
    return (
        F.col("country_name").isNotNull()
        & F.col("league_name").isNotNull()
        & F.col("season").isNotNull()
    )


def clean_teams(entries: DataFrame, require_url: bool = False) -> DataFrame:
    """Fill missing fields, strip all but the URL, and set ``reason`` on duplicates and entries without league context.

    Teams without a URL cannot be deduplicated, so they are all kept unless ``require_url`` rejects them.
    """
    rules = {"no_context": ~has_league_context()} | (
        {"no_url": F.col("team_url").isNull()} if require_url else {}
    )
    cleaned_cols = {name: strip_text(fill_missing(name)) for name in TEAM_FIELDS} | {
        "team_url": fill_missing("team_url")
    }
    validated = apply_rules(entries, rules).withColumns(cleaned_cols)
    return reject_duplicates(
        validated,
        "team_url",
        FILE_ORDER_COLUMNS,
        "duplicate_url",
        exempt=F.col("team_url") == UNKNOWN_TEXT,
    )
