"""Fuzz tests comparing the Spark parsers with pure-Python reference implementations.

All inputs are synthetic: seed lines with up to three character or field mutations.
"""

import random
import re
from datetime import date, datetime

import pytest

from tests import made_up
from tests.support import assert_rows
from txflow.records import cards, retail, trips

PADDING_CHARS = "".join(map(chr, range(0x21)))
NOISE_TOKENS = [
    *",,,--..//++00119eEdDfFxXpT: \t\n\x00\x7f\xa0\u0663",
    "",
    "",
    "NaN",
    "0x1p3",
]
EDGE_CASE_FIELDS = (
    made_up.EDGE_CASE_NUMBERS
    + made_up.EDGE_CASE_INTEGERS
    + made_up.EDGE_CASE_TIMESTAMPS
    + made_up.EDGE_CASE_DATES
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Compare `columns` of valid rows and `error_cols` of invalid rows with `reference_parser`."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_matches(
        parser, reference_parser, seed_lines, columns, error_cols=("reason",)
    ):
        lines = list(enumerate(generate_corrupted_lines(seed_lines), 2))
        df = spark.createDataFrame(lines, "line_no bigint, line_text string")
        parsed = parser(df.withColumn("msg_value", df.line_text)).toArrow().to_pylist()
        actual = [
            (
                row["line_text"],
                *[row[name] for name in (error_cols if row["reason"] else columns)],
            )
            for row in parsed
        ]
        assert_rows(actual, [(line, *reference_parser(line)) for _, line in lines])
        assert 0.05 < sum(row["reason"] is None for row in parsed) / len(parsed) < 0.95

    return assert_matches


def generate_corrupted_lines(seed_lines, count=8000):
    rng = random.Random(8)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.2:
                fields = line.split(",")
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
                line = ",".join(fields)
            else:
                pos = rng.randrange(len(line) + 1)
                line = (
                    line[:pos]
                    + rng.choice(NOISE_TOKENS)
                    + line[pos + rng.randrange(2) :]
                )
        yield line


def split_and_trim(line):
    return [field.strip(PADDING_CHARS) for field in line.rstrip(",").split(",")]


def matches_pattern(pattern, text):
    return re.fullmatch(pattern, text, re.ASCII)


def as_number(text):
    text = text.strip(PADDING_CHARS)
    if matches_pattern(
        r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)", text
    ):
        return float(text.rstrip("dDfF"))
    if matches_pattern(
        r"(?i)[+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+[df]?", text
    ):
        try:
            return float.fromhex(text.rstrip("dDfF"))
        except OverflowError:
            return float("-inf" if text.startswith("-") else "inf")
    return None


def as_integer(text):
    return (
        int(text)
        if matches_pattern(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def as_time(text):
    try:
        format_match = matches_pattern(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
        return datetime(*map(int, re.findall(r"\d+", text))) if format_match else None
    except ValueError:
        return None


def parse_expected_retail_date(text):
    if not matches_pattern(r"\d\d-[A-Za-z]{3}-\d\d", text):
        return None
    try:
        return date(
            2000 + int(text[7:]),
            datetime.strptime(text[3:6], "%b").month,
            int(text[:2]),
        )
    except ValueError:
        return None


def test_card_parser_matches_reference(check):
    def reference_parser(line):
        fields = split_and_trim(line)
        if len(fields) != 6:
            return ["field_count"]
        amount = as_number(fields[2])
        return ["bad_amount"] if amount is None else [*fields, amount]

    seeds = ["1,J,21.5,x,e,t", ",,7,,,\t", "12, \xe9 ,-1e3,x\xe9,,2024"]
    check(cards.parse_messages, reference_parser, seeds, [*cards.TEXT_FIELDS, "amount"])


def test_clean_retail_parser_matches_reference(check):
    def reference_parser(line):
        fields = split_and_trim(line)
        if len(fields) < 3:
            return ["field_count"]
        customer = fields[0]
        day = parse_expected_retail_date(fields[1])
        amount = fields[2]
        if not customer or not day:
            return ["bad_date" if customer else "no_customer"]
        is_decimal = matches_pattern(r"[+-]?\d+(\.\d+)?", amount)
        return [customer, day, float(amount)] if is_decimal else ["bad_amount"]

    seeds = ["C,29-Feb-20,1.5", "C1,31-MAR-09,-70,x", "C,30-apr-11,9"]
    check(
        retail.parse_clean,
        reference_parser,
        seeds,
        ["customer_id", "trans_date", "tran_amount"],
    )


def test_verbatim_retail_parser_matches_reference(check):
    def reference_parser(line):
        fields = line.rstrip(",").split(",")
        if len(fields) < 3:
            return ["field_count"]
        amount = as_number(fields[2])
        return ["bad_amount"] if amount is None else [*fields[:2], amount]

    seeds = ["C,d,1.5", " ,, 7e1 ,x"]
    check(
        retail.parse_verbatim,
        reference_parser,
        seeds,
        ["customer_id", "trans_date", "tran_amount"],
    )


def test_trip_parser_matches_reference(check):
    parsers = {
        "timestamp_ntz": as_time,
        "int": as_integer,
        "double": as_number,
        "string": str,
    }
    reasons = {
        "timestamp_ntz": "bad_time",
        "int": "bad_integer",
        "double": "bad_number",
    }

    def reference_parser(line):
        fields = split_and_trim(line)
        dtypes = [dtype for _, dtype in trips.LAYOUT]
        values = {
            i: parsers[t](text) for i, (t, text) in enumerate(zip(dtypes, fields)) if t
        }
        invalid_indices = [index for index, value in values.items() if value is None]
        if len(fields) >= 20 and not invalid_indices:
            return values.values()
        if fields[0] == "VendorID" or len(fields) < 20:
            return ["header" if fields[0] == "VendorID" else "field_count", None]
        return [reasons[dtypes[invalid_indices[0]]], invalid_indices[0]]

    line = made_up.make_trip_line("2024-02-29 23:59:50", zone=2147483640)
    seeds = [line, line, line + ",9,", "VendorID" + line[1:]]
    check(
        trips.parse_lines,
        reference_parser,
        seeds,
        trips.TRIP_COLUMNS,
        ["reason", "bad_field"],
    )


def test_retail_date_parsing_matches_reference_for_all_dates(spark):
    months = [date(2000, month, 1).strftime("%b") for month in range(1, 13)]
    texts = [
        f"{d:02}-{month}-{y:02}"
        for d in range(41)
        for month in months
        for y in range(100)
    ]
    rows = [(text, 1.0) for text in texts]
    purchases = spark.createDataFrame(rows, ["trans_date", "tran_amount"])
    parsed_df = retail.filter_priced_purchases(purchases).select("trans_date", "day")
    assert_rows(parsed_df, [(text, parse_expected_retail_date(text)) for text in texts])
