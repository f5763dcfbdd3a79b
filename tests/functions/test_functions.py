"""Edge case tests for column expressions."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows
from txflow.functions import clock, fields, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that an expression maps each input to its output, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, data_type, cases):
        df = spark.createDataFrame(list(enumerate(cases)), f"id int, value {data_type}")
        assert_rows(
            df.select("id", expression(col("value"))), enumerate(cases.values())
        )

    return assert_cases


def test_split_drops_only_trailing_empty_fields(check):
    cases = {
        "a,,b,,": ["a", "", "b"],
        "a, ": ["a", " "],
        ',"a,b"': ["", '"a', 'b"'],
        None: None,
    }
    check(fields.split_fields, "string", cases)


def test_trim_removes_control_characters_but_keeps_non_ascii_spaces(check):
    check(
        fields.trimmed,
        "string",
        {"\x00\t a b\r\n": "a b", "\xa0a\x7f": "\xa0a\x7f", " ": ""},
    )


def test_number_parsing(check):
    valid = {
        "7.": 7.0,
        ".5": 0.5,
        " -1E3\t": -1000.0,
        "64d": 64.0,
        "0x1p3": 8.0,
        "-0X.8P1f": -1.0,
    }
    special = {"+NaN": nan, "-Infinity": -inf, "1e999": inf}
    invalid = [
        "",
        ".",
        "nan",
        "inf",
        "NaNd",
        "64q",
        "0x10",
        "1e",
        "1,5",
        "\xa01",
        "9" * 20000 + "x",
    ]
    check(fields.to_number, "string", valid | special | dict.fromkeys(invalid))


def test_plain_decimal_parsing(check):
    invalid = ["52x", "52d", "1e3", "NaN", "7.", ".5", "7\n"]
    check(
        fields.to_plain_decimal,
        "string",
        {"+52": 52.0, "-0.25": -0.25} | dict.fromkeys(invalid),
    )


def test_iso_timestamps_must_be_valid_and_complete(check):
    valid = ["2024-03-10T02:30:00", "0001-01-01T00:00:00", "9999-12-31T23:59:59"]
    invalid = [
        "0000-01-01T00:00:00",
        "2023-02-29T10:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01",
    ]
    cases = {value: datetime.fromisoformat(value) for value in valid}
    check(fields.to_iso_time, "string", cases | dict.fromkeys(invalid))


def test_retail_date_parsing(check):
    valid = {"29-fEB-00": date(2000, 2, 29), "31-Dec-99": date(2099, 12, 31)}
    invalid = [
        "29-Feb-23",
        "1-Jan-23",
        "01-Foo-23",
        "01-Jan-2023",
        " 01-Jan-23",
        "",
        None,
    ]
    check(fields.to_retail_date, "string", valid | dict.fromkeys(invalid))


def test_is_finite(check):
    cases = {
        1.7976931348623157e308: True,
        0.0: True,
        nan: False,
        -inf: False,
        None: None,
    }
    check(numbers.is_finite, "double", cases)


def test_shortest_digits(check):
    typical = {
        22.0: "22.0",
        100 * 1.1: "110.00000000000001",
        2.2e7: "2.2E7",
        5.5e-4: "5.5E-4",
    }
    special = {-0.0: "-0.0", nan: "NaN", -inf: "-Infinity", None: None}
    overlong = {
        2e23: "2.0E23",
        1e17 * 1.1: "1.1000000000000002E17",
        2**-44: "5.684341886080802E-14",
    }
    check(numbers.shortest_digits, "double", typical | special | overlong)


def test_ntz_arithmetic_ignores_daylight_saving_gap(check):
    gap_time = datetime(2024, 3, 10, 2, 44, 30, 500000)
    data_type = "timestamp_ntz"
    check(clock.hour_start, data_type, {gap_time: datetime(2024, 3, 10, 2), None: None})
    check(
        lambda t: clock.time_bucket_start(t, 30),
        data_type,
        {gap_time: datetime(2024, 3, 10, 2, 30)},
    )
    check(
        lambda t: clock.minutes_between(t, t + clock.minutes_interval(61)),
        data_type,
        {gap_time: 61.0},
    )


def test_ntz_round_trips_through_utc_instant(check):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59),
    ]
    cases = dict(zip(times, times))
    check(
        lambda t: clock.utc_instant_to_ntz(clock.ntz_to_utc_instant(t)),
        "timestamp_ntz",
        cases,
    )


def test_line_tokens(check):
    cases = {
        "Hello, hello world!": ["Hello", "hello", "world"],
        "": [""],
        " foo bar! ": ["", "foo", "bar"],
        "***": [],
        "\xc9tion dans": ["", "tion", "dans"],
    }
    check(text.line_tokens, "string", cases)


def test_email_validation(check):
    # These addresses are synthetic test data.
    invalid = [
        "a@b.c",
        "a@b.org\n",
        " a@b.org",
        "@b.org",
        "a@.org",
        "\xe9@b.org",
        "",
        None,
    ]
    check(
        text.is_email,
        "string",
        {"A.b+c@x-y.example.ORG": True} | dict.fromkeys(invalid, False),
    )


def test_greeting(check):
    check(
        text.greeting,
        "string",
        {" Ann": "Hello,  Ann!", "": "Hello, !", None: "Hello, null!"},
    )
