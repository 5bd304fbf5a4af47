"""DuckDB expressions that parse the site's text formats, used in the reference SQL the jobs are tested against."""

import string
from collections.abc import Callable, Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def map_columns(names: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list with ``build_expr(name) AS name`` for each column."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in names)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_not_blank(text: str) -> str:
    return f"coalesce({strip(text)} <> '', false)"


def bare(text: str) -> str:
    return f"nullif({strip(text)}, '')"


def normalize_name(text: str) -> str:
    return f"regexp_replace(lower(strip_accents({text})), '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def edits(left: str, right: str) -> str:
    """Build the Levenshtein distance between two normalized names.

    DuckDB counts bytes, so non-ASCII characters are first mapped to uppercase ASCII letters.
    """
    non_ascii_chars = f"array_to_string(list_sort(list_distinct(regexp_extract_all({left} || {right}, '[^[:ascii:]]'))), '')"
    left, right = (
        f"translate({text}, coalesce({non_ascii_chars}, ''), '{string.ascii_uppercase}')"
        for text in (left, right)
    )
    return f"levenshtein({left}, {right})"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(text)}, '{_NUMBER_PATTERN}') THEN try_cast({strip(text)} AS DOUBLE) END"


def whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(text)}, '[+-]?[0-9]+') THEN try_cast({strip(text)} AS INTEGER) END"


def money(text: str) -> str:
    amount = f"replace({strip(text)}, '€', '')"
    multiplier = f"CASE right({amount}, 1) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'n' THEN 1000000000 ELSE 1 END"
    scaled = f"try_cast(rtrim({amount}, 'kmbn') AS DECIMAL(27, 9)) * {multiplier}"
    return f"CASE WHEN regexp_full_match({amount}, '{_NUMBER_PATTERN}(k|m|bn)?') THEN ({scaled})::VARCHAR::DOUBLE END"


def metric(name: str) -> str:
    return (
        money(name)
        if name in ("total_value", "avg_market", "total_market")
        else number(name)
    )


def count(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '[0-9]') THEN {whole(text)} ELSE 0 END"


def parse_height(text: str) -> str:
    return count(f"regexp_replace({text}, '[m,]', '', 'g')")


def value(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '[0-9]') THEN {money(text)} ELSE 0 END"


def minutes(text: str) -> str:
    digits = f"regexp_replace({text}, '[''.]', '', 'g')"
    return f"CASE WHEN {strip(text)} = '-' THEN 0 ELSE {whole(digits)} END"


def date(text: str) -> str:
    matches_format = (
        f"regexp_full_match({strip(text)}, '[A-Z][a-z]{{2}} [0-9]{{1,2}}, [0-9]{{4}}')"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({strip(text)}, '%b %d, %Y')::DATE END"


def parse_birth_date(text: str) -> str:
    return date(f"split_part({text}, '(', 1)")


def exact(double_expr: str) -> str:
    """Cast a double to DECIMAL via VARCHAR to recover the decimal value it was parsed from."""
    return f"({double_expr})::VARCHAR::DECIMAL(30, 8)"
