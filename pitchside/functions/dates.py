"""Parsers for the site's date format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName
from pitchside.functions.text import UNKNOWN_DATE, parse_if_matches, strip_text

# The site's date format, e.g. "Mar 5, 1998".
SITE_DATE_FORMAT = "MMM d, yyyy"
_SITE_DATE_PATTERN = r"[A-Z][a-z]{2} [0-9]{1,2}, (?!0000)[0-9]{4}"


def parse_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date in the site's format, falling back to the Spark datetime patterns in ``formats``.

    Placeholders and invalid dates become null.
    """
    site_date = parse_if_matches(
        text, _SITE_DATE_PATTERN, lambda date: F.try_to_date(date, SITE_DATE_FORMAT)
    )
    return F.coalesce(
        site_date, *[F.try_to_date(strip_text(text), fmt) for fmt in formats]
    )


def birth_date_text(text: ColumnOrName) -> Column:
    """``"Mar 5, 1998 (24)"`` without the age."""
    return strip_text(F.substring_index(text, "(", 1))


def parse_birth_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date-of-birth cell, ignoring the age suffix."""
    return parse_date(F.rtrim(F.substring_index(text, "(", 1)), formats)


def mark_unknown_date(text: ColumnOrName) -> Column:
    """Replace the non-breaking space that pages show for an unknown date with the ``UNKNOWN_DATE`` placeholder."""
    return F.replace(text, F.lit("\xa0"), F.lit(UNKNOWN_DATE))
