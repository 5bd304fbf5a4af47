"""Table-driven tests for the column parsing and formatting functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitchside.functions import arrays, dates, distributions, numbers, text, urls
from tests.compare import collect_rows

TEAM_URL = "https://a.test/alder/startseite/verein/7/saison_id/2022"

TEXT_CASES = {
    text.strip_text: {
        "\xa0a b\n": "a b",
        "\N{IDEOGRAPHIC SPACE}\t": "",
        "à": "à",
        "…a…": "…a…",
        None: None,
    },
    text.strip_to_null: {" a": "a", "\xa0": None},
    text.has_text: {None: False, " ": False, "-": True},
    text.fill_missing: {None: "empty string", "": "empty string", "  ": "  "},
    numbers.to_number: {
        "25.9": 25.9,
        " +3\n": 3.0,
        "007": 7.0,
        **dict.fromkeys(["-", "1d", "nan", "1e3", ".5", "5.", "٣", "9" * 400]),
    },
    numbers.to_int: {
        "25.9": 25,
        "-25.9": -25,
        "-0.5": 0,
        " 3 ": 3,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "-": None,
    },
    numbers.to_whole_number: {"17": 17, "+4": 4, "1.0": None, "99999999999": None},
    numbers.parse_money: {
        "€1.25bn": 1.25e9,
        "€750k": 750e3,
        "€12": 12.0,
        "12": 12.0,
        "€8.20m": 8200000.0,
        "+€4.10m": 4100000.0,
        "€-3.00m": -3e6,
        **dict.fromkeys(
            ["-", "empty string", None, "€", "€5M", "€1,5m", "+-0", "1km", "€5Th."]
        ),
    },
    numbers.parse_player_value: {
        None: 0.0,
        "-": 0.0,
        "unknown": 0.0,
        "€750k": 750e3,
        "€5M": None,
    },
    numbers.int_or_zero: {
        "17": 17,
        "-": 0,
        None: 0,
        "Not used during this season": 0,
        "12a": None,
    },
    numbers.float_or_zero: {"1.75": 1.75, "-": 0.0, "1,5": 0.0, None: 0.0},
    numbers.parse_height_cm: {
        "1,88m": 188,
        "1,85 m": 185,
        "1,9m": 19,
        "-": 0,
        "m": 0,
        None: 0,
        "1.85m": None,
    },
    numbers.parse_minutes: {
        "3.060'": 3060,
        "90'": 90,
        " - ": 0,
        "Minutes": None,
        None: None,
    },
    dates.parse_date: {
        **{
            "Jul 1, 2019": date(2019, 7, 1),
            " Feb 29, 2000 ": date(2000, 2, 29),
            "Mar 05, 1998": date(1998, 3, 5),
        },
        **dict.fromkeys(
            [
                "Feb 29, 1900",
                "March 5, 1998",
                "Mar 5, 98",
                "Foo 1, 2000",
                "Jan 1, 0000",
                "\xa0",
                "00-00-0000",
            ]
        ),
    },
    dates.parse_birth_date: {
        "Mar 5, 1998 (24)": date(1998, 3, 5),
        "Mar 5, 1998": date(1998, 3, 5),
        "- (24)": None,
    },
    dates.birth_date_text: {" N/A (24) (x)": "N/A", "(24)": ""},
    dates.mark_unknown_date: {"\xa0": "00-00-0000", "-": "-"},
    urls.absolute_url: {"/a": "https://www.football.example/a", None: None},
    urls.stats_url: {
        TEAM_URL: "https://a.test/alder/leistungsdaten/verein/7/reldata/%262022/plus/1",
        "https://a.test/b": None,
    },
    urls.club_url: {TEAM_URL: TEAM_URL.removesuffix("/2022"), "plain": "plain"},
    urls.url_host: {
        "HTTPS://u:p@A.Test:80/x@y": "a.test",
        "http://[::1]:8/": "[::1]",
        "http://a.test?b@c": "a.test",
        "//a.test": None,
    },
}

LIST_CASES = {
    text.join_nationalities: {
        (): None,
        (None,): None,
        ("A",): "A",
        ("A", None, "B", "C"): "A, B, C",
        None: None,
    },
    arrays.compact_strings: {(" a ", None, "\xa0", "b"): ["a", "b"]},
    arrays.count_present: {("a", None): 1, None: 0},
}


def apply_column_function(spark, function, inputs, dtype="string"):
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame([(item,) for item in inputs], f"v {dtype}").select(
                function("v")
            )
        )
    ]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


@pytest.mark.parametrize("function", LIST_CASES, ids=lambda function: function.__name__)
def test_array_functions(spark, function):
    cases = LIST_CASES[function]
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, "array<string>")))
        == cases
    )


def test_stride_slice(spark):
    actual = apply_column_function(
        spark,
        lambda column: arrays.stride_slice(column, 4, 3),
        [list(range(11)), []],
        "array<int>",
    )
    assert actual == [[4, 7, 10], []]


def test_sum_present_skips_null_and_nan(spark):
    actual = apply_column_function(
        spark,
        arrays.sum_present,
        [[1.0, None, float("nan"), 2.0], [None], None],
        "array<double>",
    )
    assert actual == [3.0, None, None]


def test_missing_value_placeholder_can_be_null(spark):
    for function in (
        text.fill_missing,
        numbers.parse_player_value,
        numbers.parse_height_cm,
        numbers.int_or_zero,
    ):
        assert apply_column_function(
            spark, lambda column: function(column, missing=None), [""]
        ) == [None]


def test_parse_money_is_exact_for_two_decimal_amounts(spark):
    amounts = [Decimal(cents) / 100 for cents in range(1, 3000)]
    actual = apply_column_function(
        spark, numbers.parse_money, [f"€{amount}m" for amount in amounts]
    )
    assert actual == [float(amount * 10**6) for amount in amounts]


def test_formatting_rounds_half_away_from_zero(spark):
    assert apply_column_function(
        spark, text.format_percent, [0.25, 0.35, -0.25, -0.01, 100.0, None], "double"
    ) == [
        "0.3%",
        "0.4%",
        "-0.3%",
        "0.0%",
        "100.0%",
        None,
    ]
    assert apply_column_function(
        spark, text.format_metric, [0.125, 1e15, None], "double"
    ) == ["0.13", "1000000000000000.00", None]


def test_known_p_values(spark):
    p_values_df = spark.range(1).select(
        distributions.f_test_p_value(F.lit(9.0), F.lit(2), F.lit(6)).alias("f"),
        *[
            distributions.correlation_p_value(F.lit(r).cast("double"), F.lit(n)).alias(
                f"r{n}"
            )
            for r, n in [(0.8, 5), (-1, 6), (0, 7), (None, 8), (0.9, 5000)]
        ],
    )
    assert collect_rows(p_values_df) == [
        (
            pytest.approx(0.015625),
            pytest.approx(0.104088, rel=1e-5),
            0.0,
            1.0,
            None,
            0.0,
        )
    ]
