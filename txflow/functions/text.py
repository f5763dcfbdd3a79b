"""Expressions that tokenize, validate and format text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    url_decode,
)

from txflow.functions.fields import matches_fully

# In Java, \w is an ASCII letter, digit or underscore, so accented letters separate words.
_WORD = r"\w+"
_EMPTY_TOKEN = r"\A(?=\W++\w|\z)"
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}+"


def words(text: Column) -> Column:
    """Extract the maximal runs of ASCII letters, digits and underscores, preserving case."""
    return array_remove(split(text, r"\W+"), "")


def line_tokens(line: Column) -> Column:
    """Split a line on runs of non-word characters, dropping trailing empty tokens.

    The result is the line's words, preceded by one empty token if the line is empty or a separator
    comes before its first word.
    """
    return regexp_extract_all(line, lit(f"{_WORD}|{_EMPTY_TOKEN}"), 0)


def is_email(text: Column, pattern: str = EMAIL) -> Column:
    """Check whether the entire untrimmed text is an email address. Null input returns false."""
    return coalesce(matches_fully(text, pattern), lit(False))


def to_string_null_safe(value: Column) -> Column:
    """Cast to string, rendering null as ``"null"`` so it does not propagate through ``concat``."""
    return coalesce(value.cast("string"), lit("null"))


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, where plus signs are literal."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def greeting(name: Column) -> Column:
    """Return ``Hello, <name>!``, using the name verbatim."""
    return concat(lit("Hello, "), to_string_null_safe(name), lit("!"))
