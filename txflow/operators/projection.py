"""Projection helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    With ``withColumn``, predicate pushdown moves a later filter below the projection and inlines
    the expression at every reference, so a line would be split once per field. Filters are not
    pushed below a generator, and a single-element generator stays within whole-stage codegen.
    """
    generator = inline(array(struct(*columns.values())))
    return rows.select("*", generator.alias(*columns))
