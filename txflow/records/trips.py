"""Parse taxi trips from 20-field CSV lines. The trip record uses 19 of the fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, size, split, when

from txflow.functions.fields import (
    INTEGER,
    ISO_DATE,
    NUMBER,
    PADDING,
    TIME_OF_DAY,
    matches_fully,
    split_fields,
    trimmed,
)
from txflow.operators.projection import with_columns_evaluated_once
from txflow.records import is_accepted

# Name and data type of each field, in CSV order. Fields with no type are ignored.
LAYOUT = [
    ("vendor_id", "string"),
    ("pickup_time", "timestamp_ntz"),
    ("dropoff_time", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("ratecode_id", "int"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", None),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]
TRIP_COLUMNS = [name for name, data_type in LAYOUT if data_type]
TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LAYOUT if data_type
)
HEADER_FIRST_FIELD = "VendorID"

_TIMESTAMP_PATTERN = f"{ISO_DATE} {TIME_OF_DAY}"
# Expected format and reject reason for each validated data type.
_PATTERNS_BY_TYPE = {
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "int": INTEGER,
    "double": NUMBER,
}
_REJECT_REASONS_BY_TYPE = {
    "timestamp_ntz": "bad_time",
    "int": "bad_integer",
    "double": "bad_number",
}
# Fast path: most lines contain only digits and the characters ,-./ after store_and_fwd_flag.
# For these lines, casting is at least as strict as the patterns above.
_COMMON_LINE_PATTERN = (
    rf"[^,]*,{_TIMESTAMP_PATTERN},{_TIMESTAMP_PATTERN},[^,]*,\d[,-9]*"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding trip columns, a reject `reason` and the first `bad_field` index.

    A single regex extracts the leading well-formed fields, and only those are cast. The first
    null value then identifies the invalid field, whether the cause is a bad format, a nonexistent
    date or an integer overflow. Lines that match the common pattern skip this regex, which halves
    the parsing time per line.
    """
    line = col("line_text")
    well_formed_prefix = regexp_extract(line, _leading_fields_pattern(), 0)
    castable_text = when(matches_fully(line, _COMMON_LINE_PATTERN), line).otherwise(
        well_formed_prefix
    )
    df = with_columns_evaluated_once(lines, _fields=split(castable_text, ","))
    parsed_columns = {
        name: _parse_field(index, data_type)
        for index, (name, data_type) in enumerate(LAYOUT)
        if data_type
    }
    df = with_columns_evaluated_once(df, **parsed_columns)

    validated_fields = [
        (index, name)
        for index, (name, data_type) in enumerate(LAYOUT)
        if data_type in _PATTERNS_BY_TYPE
    ]
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN {index}" for index, name in validated_fields
    )
    df = with_columns_evaluated_once(df, _fault=expr(f"CASE {null_checks} END"))
    reject_reasons = ", ".join(
        f"'{_REJECT_REASONS_BY_TYPE.get(data_type, '')}'" for _, data_type in LAYOUT
    )
    invalid_index = col("_fault")
    reason = (
        when(invalid_index.isNull(), None)
        .when(col("vendor_id") == HEADER_FIRST_FIELD, "header")
        .when(size(split_fields(line)) < len(LAYOUT), "field_count")
        .otherwise(expr(f"array({reject_reasons})[_fault]"))
    )
    bad_field = when(
        col("reason").isin(*_REJECT_REASONS_BY_TYPE.values()), invalid_index
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("bad_field", bad_field)
        .drop("_fields", "_fault")
    )


def parse_trips(lines: DataFrame) -> DataFrame:
    """Parse the lines and return only the valid trips."""
    return parse_lines(lines).filter(is_accepted()).drop("reason", "bad_field")


def _leading_fields_pattern() -> str:
    """Build a regex of nested optional groups that stops before the first malformed field."""
    suffix = ""
    for _, data_type in reversed(LAYOUT[1:]):
        field_pattern = (
            f"{PADDING}{_PATTERNS_BY_TYPE[data_type]}{PADDING}(?![^,])"
            if data_type in _PATTERNS_BY_TYPE
            else "[^,]*+"
        )
        suffix = f"(?:,{field_pattern}{suffix})?"
    return rf"\A[^,]*+{suffix}"


def _parse_field(index: int, data_type: str) -> Column:
    field_expr = f"get(_fields, {index})"
    return (
        trimmed(expr(field_expr))
        if data_type == "string"
        else expr(f"try_cast({field_expr} AS {data_type})")
    )
