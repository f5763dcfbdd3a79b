"""Type-aware column sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from txflow.functions.numbers import sum_or_zero


def sum_by_type(df: DataFrame) -> DataFrame:
    """Return a single row with the sum of every column.

    Numeric columns are summed (integers in 64 bits), booleans are combined with logical OR, and
    structs are summed field by field. Nulls are ignored, and empty input yields 0 or false.
    """
    return df.agg(
        *[_sum_column(col(f.name), f.dataType).alias(f.name) for f in df.schema]
    )


def _sum_column(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return sum_or_zero(column)
    if isinstance(data_type, BooleanType):
        return coalesce(bool_or(column), lit(False))
    if isinstance(data_type, StructType):
        return struct(
            *[_sum_column(column[f.name], f.dataType).alias(f.name) for f in data_type]
        )
    raise TypeError(f"no addition is defined for {data_type.simpleString()}")
