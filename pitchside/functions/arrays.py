"""Helpers for array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName
from pitchside.functions.numbers import nan_to_null
from pitchside.functions.text import strip_text


def numeric_array_literal(numbers: Sequence, element_type: str) -> Column:
    """Build an array literal with a single JVM call, whereas ``lit`` needs several per element."""
    return F.from_json(F.lit(json.dumps(list(numbers))), f"array<{element_type}>")


def compact_strings(items: ColumnOrName) -> Column:
    """Strip each element and drop those that are null or blank."""
    return F.filter(F.transform(items, strip_text), lambda item: item != "")


def stride_slice(items: ColumnOrName, offset: int, step: int) -> Column:
    """Return every ``step``-th element, starting at ``offset``."""
    return F.filter(
        items, lambda _, index: (index >= offset) & ((index - offset) % step == 0)
    )


def nullify_earlier_duplicates(items: ColumnOrName) -> Column:
    """Replace all but the last occurrence of each element with null, preserving array positions."""

    def keep_if_last_occurrence(item: Column, index: Column) -> Column:
        return F.when(
            ~F.array_contains(F.slice(items, index + 2, F.size(items)), item), item
        )

    return F.transform(items, keep_if_last_occurrence)


def array_size_or_zero(items: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def count_present(items: ColumnOrName) -> Column:
    """Return the number of non-null elements, or 0 for a null array."""
    return array_size_or_zero(F.array_compact(items))


def sum_present(numbers: ColumnOrName) -> Column:
    """Sum the elements that are neither null nor NaN. Returns null if there are none."""
    return F.aggregate(
        F.transform(numbers, nan_to_null),
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )
