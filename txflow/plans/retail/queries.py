"""Retail jobs and queries on `retail_lines` and `retail_transactions` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.retail import loads, reports
from txflow.plans.retail.cohorts import cohort_retention
from txflow.plans.retail.refresh import MonthlySummary
from txflow.plans.retail.segments import customer_segments
from txflow.records import HIGH_VALUE_THRESHOLD
from txflow.sources.tables import read_table, table_path
from txflow.storage.workspace import make_work_folder


def retail_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with no malformed lines and return their purchases."""
    input_path = table_path(data_dir, "retail_lines")
    return loads.strict_load(
        spark, input_path, make_work_folder(spark, "retail-strict")
    ).accepted


def retail_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines from all files and return them as typed purchases."""
    input_path = table_path(data_dir, "retail_lines")
    return loads.clean_load(
        spark, input_path, make_work_folder(spark, "retail-clean")
    ).accepted


def retail_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with their rejection reasons."""
    input_path = table_path(data_dir, "retail_lines")
    return loads.quarantine(
        spark, input_path, make_work_folder(spark, "retail-quarantine")
    )


def retail_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report for the input files and return its averages."""
    input_path = table_path(data_dir, "retail_lines")
    return loads.write_monthly_report(
        spark, input_path, make_work_folder(spark, "retail-report")
    ).averages


def retail_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, write reports on the loaded purchases, and return the monthly report."""
    input_path = table_path(data_dir, "retail_lines")
    return loads.load_and_report(
        spark, input_path, make_work_folder(spark, "retail-load")
    ).months


def retail_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a monthly summary from stored purchases, merge in new files, and return it."""
    summary = MonthlySummary(spark, make_work_folder(spark, "retail-summary"))
    summary.start_from(_read_purchases(spark, data_dir))
    summary.add_files(table_path(data_dir, "retail_lines"))
    return summary.read()


def retail_high_value(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the purchases above the high-value threshold."""
    return reports.high_value(_read_purchases(spark, data_dir), threshold)


def retail_high_value_total(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the count and total amount of purchases above the high-value threshold."""
    return reports.high_value_total(_read_purchases(spark, data_dir), threshold)


def retail_average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall average purchase amount."""
    return reports.average_amount(_read_purchases(spark, data_dir))


def retail_average_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount of stored purchases, grouped by raw month and year strings."""
    return reports.average_by_month_text(_read_purchases(spark, data_dir))


def retail_median_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median amount per month."""
    return reports.median_by_month(_read_purchases(spark, data_dir))


def retail_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly averages with prior-month and prior-year values and year-to-date totals."""
    return reports.monthly_trend(_read_purchases(spark, data_dir))


def retail_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase counts, totals, and first and last purchase dates per customer."""
    return reports.customer_summary(_read_purchases(spark, data_dir))


def retail_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four k-means segments."""
    return customer_segments(_read_purchases(spark, data_dir))


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for each first-purchase cohort."""
    return cohort_retention(_read_purchases(spark, data_dir))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_transactions")
