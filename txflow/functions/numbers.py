"""Expressions for amounts that may be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, java_method, lit, when

# Jackson's number formatter, which ships with every Spark distribution.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def is_finite(value: Column | str) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null.

    Spark orders NaN above infinity, so a range check suffices and can be pushed down to Parquet.
    """
    column = col(value) if isinstance(value, str) else value
    return column.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def casts_to_shortest_string(value: Column) -> Column:
    """Check whether casting a double gives its shortest string form on every Java version."""
    return F.abs(value).between(1e-3, 1e15)


def shortest_digits(value: Column) -> Column:
    """Format a double as its shortest round-trip string: ``22.0``, ``2.2E7``, ``NaN``.

    Before Java 19, a cast emits extra digits for some very large and very small values. These use
    a slower JVM call so that the output does not depend on the cluster's Java version. The call
    disables codegen for its whole projection, so on a hot path use it only for rows that need it.
    """
    formatted = java_method(
        lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), value, lit(True)
    )
    return when(~casts_to_shortest_string(value), formatted).otherwise(
        value.cast("string")
    )
