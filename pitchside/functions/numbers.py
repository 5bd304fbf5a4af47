"""Parsers for the site's numeric formats: numbers, money, counts, heights and minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.columns import ColumnOrName, as_column
from pitchside.functions.text import parse_if_matches, strip_text
from pitchside.schemas import MONEY_METRICS

# Maps each money suffix to its power of ten.
MONEY_EXPONENTS = {"k": 3, "m": 6, "bn": 9}

# A cast alone would also accept "1d", "1e5" and "nan". The digit limits prevent a match from overflowing a double.
_NUMBER_PATTERN = r"[+-]?0*[0-9]{1,308}(?:\.[0-9]+)?"
_MONEY_PATTERN = rf"[+-]?0*[0-9]{{1,299}}(?:\.[0-9]+)?(?:{'|'.join(MONEY_EXPONENTS)})?"
_INTEGER_PATTERN = r"[+-]?[0-9]+"


def _remove_symbols(text: ColumnOrName, *symbols: str) -> Column:
    for symbol in symbols:
        text = F.replace(text, F.lit(symbol))
    return text


def _has_digit(text: ColumnOrName) -> Column:
    return as_column(text).rlike("[0-9]")


def to_number(text: ColumnOrName) -> Column:
    """Parse a plain, optionally signed decimal such as ``"25.9"`` as a double. Any other format returns null."""
    return parse_if_matches(
        text, _NUMBER_PATTERN, lambda number: number.try_cast("double")
    )


def to_int(text: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero (``"25.9"`` becomes 25). Return null if invalid or out of range."""
    return parse_if_matches(
        text,
        _NUMBER_PATTERN,
        lambda number: F.substring_index(number, ".", 1).try_cast("int"),
    )


def to_whole_number(text: ColumnOrName, dtype: str = "int") -> Column:
    """Parse an integer string as ``dtype``. Any other format, including a decimal, returns null."""
    return parse_if_matches(
        text, _INTEGER_PATTERN, lambda number: number.try_cast(dtype)
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount such as ``"€8.20m"`` into euros, returning null if it is invalid.

    The suffix is rewritten as an exponent before the cast. This yields exactly 8200000,
    whereas multiplying 8.2 by a million would introduce floating-point error.
    """

    def to_euros(amount: Column) -> Column:
        for suffix, exponent in MONEY_EXPONENTS.items():
            amount = F.replace(amount, F.lit(suffix), F.lit(f"E{exponent}"))
        return amount.try_cast("double")

    return parse_if_matches(_remove_symbols(text, "€"), _MONEY_PATTERN, to_euros)


def parse_player_value(text: ColumnOrName, missing: float | None = 0.0) -> Column:
    """Parse a player's value in euros, returning ``missing`` if the text has no digits."""
    return F.when(_has_digit(text), parse_money(text)).otherwise(F.lit(missing))


def int_or_zero(text: ColumnOrName, missing: int | None = 0) -> Column:
    """Parse a count. Return ``missing`` if there are no digits (a dash, a note or null), and null if parsing fails."""
    return F.when(_has_digit(text), to_whole_number(text)).otherwise(F.lit(missing))


def float_or_zero(text: ColumnOrName) -> Column:
    """Parse a number as a double, defaulting to 0 if it is null or invalid."""
    return F.coalesce(to_number(text), F.lit(0.0))


def parse_height_cm(text: ColumnOrName, missing: int | None = 0) -> Column:
    """Parse a height in centimetres (``"1,88m"`` becomes 188), returning ``missing`` if the text has no digits."""
    return int_or_zero(_remove_symbols(text, "m", ","), missing)


def parse_minutes(text: ColumnOrName) -> Column:
    """Parse minutes played (``"3.060'"`` becomes 3060). Return 0 for a dash and null for other invalid text."""
    return F.coalesce(
        to_whole_number(_remove_symbols(text, "'", ".")),
        F.when(strip_text(text) == "-", 0),
    )


def parse_metric(name: str) -> Column:
    """Parse the league or team metric column ``name`` as a double, using the money parser for money metrics."""
    return (parse_money if name in MONEY_METRICS else to_number)(name)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that missing doubles have a single representation."""
    return F.nanvl(value, F.lit(None).cast("double"))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))
