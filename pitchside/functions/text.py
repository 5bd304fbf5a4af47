"""Column functions for stripping whitespace, filling missing values and formatting strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. By default, SQL trim removes only the ASCII space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Placeholders for missing strings and dates in stored records.
UNKNOWN_TEXT = "empty string"
UNKNOWN_DATE = "00-00-0000"


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Values that start and end with a visible ASCII character skip the trim, which is five times faster.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def parse_if_matches(
    text: ColumnOrName, pattern: str, convert: Callable[[Column], Column]
) -> Column:
    """Apply ``convert`` to the stripped text if it fully matches ``pattern``; otherwise return null.

    Values that already match skip the cost of stripping.
    """
    text = as_column(text)
    anchored_pattern = rf"\A(?:{pattern})\z"
    stripped = F.btrim(text, F.lit(WHITESPACE))
    return F.when(text.rlike(anchored_pattern), convert(text)).when(
        stripped.rlike(anchored_pattern), convert(stripped)
    )


def strip_columns(*names: str) -> list[Column]:
    """Strip whitespace from the given columns, preserving their names."""
    return [strip_text(name).alias(name) for name in names]


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return F.when(has_text(text), strip_text(text))


def has_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Null input returns false."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(f"[^{WHITESPACE}]")


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize ``text`` for fuzzy matching: decompose it, remove accents, lowercase it and collapse whitespace.

    Spark SQL has no function for Unicode canonical decomposition, so this calls the bundled ICU library.
    ASCII values skip that call.
    """
    text = as_column(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    unaccented = F.when(
        F.octet_length(text) > F.length(text),
        F.regexp_replace(decomposed, r"\p{Mn}", ""),
    ).otherwise(text)
    return F.regexp_replace(F.lower(unaccented), f"[{WHITESPACE}]+", " ")


def is_empty(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null or an empty string. Whitespace-only values are not considered empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def fill_missing(text: ColumnOrName, missing: str | None = UNKNOWN_TEXT) -> Column:
    """Replace null and empty strings with ``missing``."""
    return F.when(is_empty(text), F.lit(missing)).otherwise(as_column(text))


def join_nationalities(flags: ColumnOrName) -> Column:
    """Join the non-null nationalities in ``flags`` with commas, returning null if there are none."""
    return F.when(F.array_max(flags).isNotNull(), F.array_join(flags, ", "))


def league_key(
    league: ColumnOrName, country: ColumnOrName, season: ColumnOrName
) -> Column:
    """Build the ``league_country_season`` key of a details document. Null parts become empty strings."""
    parts = [
        F.coalesce(as_column(part).cast("string"), F.lit(""))
        for part in (league, country, season)
    ]
    return F.concat_ws("_", *parts)


def format_metric(value: ColumnOrName, digits: int = 2) -> Column:
    """Format ``value`` as a fixed-point string with ``digits`` decimal places, rounding half away from zero."""
    value = as_column(value).cast("double")
    return F.when(value.isNotNull(), F.format_string(f"%.{digits}f", value))


def format_percent(percent: ColumnOrName, digits: int = 1) -> Column:
    """Format a percentage such as ``0.4%``.

    Floating-point error is rounded off first so that exact halves round away from zero.
    """
    return F.concat(
        format_metric(F.round(F.round(percent, 12), digits), digits), F.lit("%")
    )
