"""Employee greetings and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from txflow.functions.text import greeting
from txflow.operators.ranking import with_global_row_number


def add_greeting(df: DataFrame, name_col: str = "employee_name") -> DataFrame:
    """Return each name with its `greeting`."""
    return df.select(name_col, greeting(col(name_col)).alias("greeting"))


def rank_by_default_order(employees_df: DataFrame) -> DataFrame:
    """Add a row number (`place`) by name, age and salary, each ascending with nulls last."""
    order_by = [asc_nulls_last(name) for name in ("employee_name", "age", "salary")]
    return with_global_row_number(employees_df, order_by)


def rank_by_salary(employees_df: DataFrame) -> DataFrame:
    """Add a row number (`place`) by descending salary, breaking ties by name and age."""
    order_by = [
        desc_nulls_last("salary"),
        *map(asc_nulls_last, ["employee_name", "age"]),
    ]
    return with_global_row_number(employees_df, order_by)
