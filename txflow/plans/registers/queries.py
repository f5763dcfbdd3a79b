"""Queries on the `employees`, `dogs`, `credit_requests` and `credit_scores` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from txflow.operators.sums import sum_by_type
from txflow.plans.registers import credit, dogs, employees
from txflow.sources.tables import read_table


def greet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a greeting for each employee."""
    return employees.add_greeting(read_table(spark, data_dir, "employees"))


def employees_default_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by name, age and salary."""
    return employees.rank_by_default_order(read_table(spark, data_dir, "employees"))


def employees_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by descending salary."""
    return employees.rank_by_salary(read_table(spark, data_dir, "employees"))


def typed_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute type-specific sums of dog ages, vaccination flags and employees (by salary)."""
    dogs_df = read_table(spark, data_dir, "dogs").select("age", "has_current_shots")
    salaries_df = read_table(spark, data_dir, "employees").select(
        struct("salary").alias("employee")
    )
    return sum_by_type(
        dogs_df.unionByName(salaries_df, allowMissingColumns=True)
    ).select(
        col("age").alias("dog_age_sum"),
        col("has_current_shots").alias("any_current_shots"),
        col("employee.salary").alias("salary_sum"),
    )


def healthy_dog_average_age(
    spark: SparkSession,
    data_dir: str,
    sample_sizes: tuple[int, ...] = (10, 1000, 100_000),
) -> DataFrame:
    """Return the average age of the first N dogs with current shots, for each sample size N."""
    return dogs.average_healthy_age(read_table(spark, data_dir, "dogs"), sample_sizes)


def credit_list_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average credit score for each applicant list."""
    requests = read_table(spark, data_dir, "credit_requests")
    return credit.average_score_by_list(
        requests, read_table(spark, data_dir, "credit_scores")
    )


def credit_check(
    spark: SparkSession, data_dir: str, pass_mark: int = credit.PASS_MARK
) -> DataFrame:
    """Check whether each requested applicant's credit score is at least `pass_mark`."""
    requests = read_table(spark, data_dir, "credit_requests")
    return credit.check_applicants(
        requests, read_table(spark, data_dir, "credit_scores"), pass_mark
    )
