"""Parsing, deduplication and validation of league entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.entities.records import parse_metric_columns, strip_names
from pitchside.functions.text import has_text, is_empty, strip_text
from pitchside.operators.dedup import dedup_first
from pitchside.operators.reshape import flatten
from pitchside.operators.screening import (
    first_failed_rule,
    reject_duplicates,
    apply_rules,
)
from pitchside.schemas import FILE_ORDER_COLUMNS, LEAGUE_FIELDS, LEAGUE_METRICS

# The season that the metrics in a league record refer to.
REFERENCE_SEASON = 2022


def league_entries(docs: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Explode records into one row per league, with the parent record's columns and the array index in ``pos``."""
    return flatten(docs, "leagues", fields)


def parse_league_entries(docs: DataFrame, text_fields: Sequence[str] = ()) -> DataFrame:
    """Return all entries with ``text_fields`` and the three metrics parsed as numbers. Names are stripped."""
    return strip_names(
        parse_metric_columns(league_entries(docs, [*text_fields, *LEAGUE_METRICS]))
    )


def deduplicate_leagues(entries: DataFrame) -> DataFrame:
    """Keep the first entry for each non-blank URL."""
    return dedup_first(
        entries.filter(has_text("league_url")), ["league_url"], FILE_ORDER_COLUMNS
    )


def has_required_fields() -> Column:
    """Return whether a record's ``country_name`` and ``leagues`` are non-null. Empty values are allowed."""
    return F.col("country_name").isNotNull() & F.col("leagues").isNotNull()


def validate_league_fields(entries: DataFrame) -> DataFrame:
    """Apply the row-level validation rules. Adds ``reason`` and ``missing_field``, and strips the league name."""
    no_country = F.col("country_name").isNull()
    missing_field = F.when(
        ~no_country, first_failed_rule({name: is_empty(name) for name in LEAGUE_FIELDS})
    )
    rules = {
        "no_country": no_country,
        "missing_field": missing_field.isNotNull(),
        "blank_name": ~has_text("league_name"),
    }
    return apply_rules(entries, rules).withColumns(
        {"missing_field": missing_field, "league_name": strip_text("league_name")}
    )


def validate_leagues(entries: DataFrame) -> DataFrame:
    """Apply ``validate_league_fields``, then reject all but the first valid entry for each URL as duplicates."""
    return reject_duplicates(
        validate_league_fields(entries),
        "league_url",
        FILE_ORDER_COLUMNS,
        "duplicate_url",
    )
