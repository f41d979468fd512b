"""Test column functions on individual values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from jobforecast.functions import numbers, occupations, text, times
from jobforecast.sources.tables import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type, expected):
        df = create_local_dataframe(spark, zip(expected), f"value {data_type}")
        actual = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_outputs


def test_to_number_parses_supported_formats(check):
    formats = [
        "12",
        " 12 ",
        "12.0",
        "12.",
        "+12",
        "1.200000E+01",
        "120e-1",
        "0012",
        ".12e2",
    ]
    check(
        numbers.to_number,
        "string",
        dict.fromkeys(formats, 12) | {"-.5": -0.5, "1e308": 1e308},
    )


def test_to_number_returns_null_for_invalid_or_non_finite_input(check):
    non_numeric = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "n/a",
        "\\N",
        "-",
        ".",
        "e5",
        "1e",
        "+-1",
    ]
    malformed = [
        "12,50",
        "$4.20",
        "1 2",
        "12d",
        "12f",
        "0x1p3",
        "1_000",
        "12\n",
        "\t12",
        "١٢",
    ]
    overflowing = ["1e999", "-1e999", "9" * 400]
    check(
        numbers.to_number,
        "string",
        dict.fromkeys(non_numeric + malformed + overflowing),
    )


def test_to_count_accepts_only_non_negative_integers(check):
    counts = {"7": 7, " 7.0 ": 7, "0": 0, "-0": 0, "1e3": 1000}
    check(numbers.to_count, "string", counts | dict.fromkeys(["7.5", "-1", "x"]))


def test_round_to_count_rounds_half_up_and_clamps_at_zero(spark, check):
    expected = {
        -2.5: 0,
        -0.4: 0,
        0.49999999999999994: 0,
        0.5: 1,
        2.4: 2,
        2.5: 3,
        1e300: 1e300,
    }
    check(
        numbers.round_to_count,
        "double",
        expected | {None: None, 3.5: 4, 2.0**52 + 1: 2**52 + 1},
    )
    assert math.isnan(
        spark.range(1).select(numbers.round_to_count(F.lit(math.nan))).first()[0]
    )


def test_floor_division_is_exact(check):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 2]
    check(
        lambda value: numbers.floor_divide(value, 7),
        "long",
        {v: v // 7 for v in values},
    )


def test_occupation_levels(check):
    def parse_levels(code):
        return F.struct(
            occupations.onet_detailed(code),
            occupations.onet_broad(code),
            occupations.onet_major(code),
            occupations.occupation_group(code),
            occupations.is_well_formed(code),
        )

    expected = {
        "15-1132.00": ("151132", 15113, 15, "15", True),
        "15-1132": ("151132", 151132, 151132, "15", False),
        " 15-1132.00": (" 151132", 15113, 15, None, False),
        "15-1132.00\n": ("151132", 15113, 15, "15", False),
        "15-1132.00;29-1141.00": ("151132", 15113, 15, "15", False),
        "15–1132.00": ("15–1132", None, None, "15", False),
        "unknown": ("unknown", None, None, None, False),
        "": ("", None, None, None, False),
        None: (None, None, None, None, None),
    }
    check(parse_levels, "string", expected)


def test_epoch_micros_ignores_session_daylight_saving(check):
    expected = {
        datetime(2024, 3, 10, 2, 30, 0, 123456): 1710037800123456,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -500000,
        datetime(9999, 12, 31): 253402214400000000,
        None: None,
    }
    check(times.epoch_micros, "timestamp_ntz", expected)


def test_month_start(check):
    check(
        times.month_start,
        "timestamp_ntz",
        {datetime(2024, 2, 29, 23, 59): date(2024, 2, 1)},
    )


def test_tokenize_splits_on_whitespace(check):
    expected = {
        "Big Board, Alpha": ["big", "board,", "alpha"],
        " A\t\tÖ  ": ["", "a", "", "ö"],
        "no\u00a0break": ["no\u00a0break"],
        "  ": [],
        "": [],
        None: [],
    }
    check(text.tokenize, "string", expected)


def test_tokenize_splits_comma_separated_lists(check):
    expected = {
        "Big Board, Alpha": ["big board", "alpha"],
        ", A ,B , , C, , ": ["", "a ,b ", "", "c"],
        ", ": [],
        None: [],
    }
    check(lambda value: text.tokenize(value, "list"), "string", expected)


def test_trim_to_null(check):
    check(
        text.trim_to_null,
        "string",
        {" \t1 2 ": "1 2", " \t": None, "": None, None: None},
    )
