"""Expressions that split delimited text into fields and parse them into typed values.

Spark's casts are more lenient than the feeds allow: they accept ``inf``, a date without a time or
a single-digit month. Each parser therefore validates the format first. An invalid field returns
null instead of raising an error, so one malformed line cannot fail a job.

Trimming and regular expressions cost more than the casts themselves, so they are skipped when a
cheap comparison shows that they would not affect the result.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    find_in_set,
    lit,
    lower,
    make_date,
    rtrim,
    split,
    substring,
    when,
)

# Field formats as Java regular expressions. The possessive quantifiers keep matching linear on
# very long fields.
PADDING = r"[\x00-\x20]*+"
INTEGER = r"[+-]?\d++"
PLAIN_DECIMAL = r"[+-]?\d++(?:\.\d++)?"
_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
NUMBER = rf"[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity)"
ISO_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_OF_DAY = r"\d\d:\d\d:\d\d"

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_LEAP_YEAR = "(?:[02468][048]|[13579][26])"
_INVALID_DAY = f"00|31-(?:feb|apr|jun|sep|nov)|30-feb|29-feb-(?!{_LEAP_YEAR})"
_RETAIL_DATE = rf"(?i)(?!{_INVALID_DAY})(?:[0-2]\d|3[01])-(?:{'|'.join(_MONTHS)})-\d\d"
_PADDING_CHARACTERS = "".join(chr(code) for code in range(0x21))


def split_fields(text: Column, separator: str = ",") -> Column:
    """Split on every separator, with no quote handling, and drop trailing empty fields."""
    stripped = when(text.endswith(separator), rtrim(text, lit(separator))).otherwise(
        text
    )
    return split(stripped, re.escape(separator))


def trimmed(text: Column) -> Column:
    """Trim spaces and control characters (U+0000 to U+0020) from both ends."""
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = (text >= "!") & (last_byte >= lit(b"!"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(_PADDING_CHARACTERS)))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_number(text: Column) -> Column:
    """Parse any floating-point literal, optionally padded: ``7.``, ``1e3``, ``64d``, ``NaN``.

    The cast's only extra inputs are words like ``inf``, so a leading digit skips the regex check.
    """
    starts_with_digit = (text >= "0") & (text < ":")
    is_number = starts_with_digit | matches_fully(text, PADDING + NUMBER + PADDING)
    return when(is_number, text.try_cast("double"))


def to_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double."""
    return when(matches_fully(text, PLAIN_DECIMAL), text.try_cast("double"))


def to_iso_time(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format as a ``timestamp_ntz``."""
    return when(
        matches_fully(text, f"{ISO_DATE}T{TIME_OF_DAY}"), text.try_cast("timestamp_ntz")
    )


def to_retail_date(text: Column) -> Column:
    """Parse a valid date (2000-2099) in strict ``dd-MMM-yy`` format, ignoring case."""
    day = text.substr(1, 2).try_cast("int")
    year = text.substr(8, 2).try_cast("int") + 2000
    month = find_in_set(lower(text.substr(4, 3)), lit(",".join(_MONTHS)))
    return when(matches_fully(text, _RETAIL_DATE), make_date(year, month, day))
