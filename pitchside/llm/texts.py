"""Shared helpers that keep text handling consistent across operators, both in Spark expressions and inside tasks."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName, as_column

# Words are delimited by ASCII whitespace. ``bytes.split`` splits on exactly these six characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast the text to binary, treating null as empty."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(
        F.regexp_count(as_column(text), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. ``lower`` is faster, but only correct for pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a batch into contiguous slices, each exceeding ``target_size`` by at most the size of its last row."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))
