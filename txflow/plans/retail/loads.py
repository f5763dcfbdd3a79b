"""Ingestion and reporting jobs for a directory of retail CSV files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from txflow.functions.numbers import is_finite
from txflow.operators.joins import skew_safe_anti_join
from txflow.operators.ranking import first_per_group
from txflow.plans.loading import LoadResult, quarantine_table, write_parsed_records
from txflow.plans.retail import reports
from txflow.records import HIGH_VALUE_THRESHOLD, is_accepted
from txflow.records.retail import parse_clean, parse_verbatim
from txflow.sources.lines import LINE_SCHEMA, read_lines
from txflow.storage.tables import SnapshotTable, read_output
from txflow.storage.workspace import cached

RAW_SCHEMA = (
    "file_name string, customer_id string, trans_date string, tran_amount double"
)
CLEAN_SCHEMA = (
    "file_name string, customer_id string, trans_date date, tran_amount double"
)
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string"
AVERAGES_SCHEMA = (
    "month_text string, year_text string, purchases bigint, avg_amount double, "
    "high_value_purchases bigint"
)
CUSTOMERS_SCHEMA = (
    "customer_id string, purchases bigint, total_amount double, avg_amount double, "
    "high_value_total double, first_date date, last_date date"
)
MONTHS_SCHEMA = (
    "month_start date, purchases bigint, avg_amount double, median_amount double, "
    "high_value_total double, prev_month_avg double, new_customers bigint"
)


class StrictLoadResult(NamedTuple):
    """Purchases from accepted files and the first malformed line of each rejected file."""

    accepted: DataFrame
    refused_files: DataFrame


class MonthlyReport(NamedTuple):
    """The three outputs of `write_monthly_report`."""

    averages: DataFrame
    high_value: DataFrame
    quarantine: DataFrame


class LoadReports(NamedTuple):
    """The two outputs of `write_load_reports`."""

    months: DataFrame
    customers: DataFrame


def strict_load(spark: SparkSession, input_path: str, output: str) -> StrictLoadResult:
    """Load each file all-or-nothing, for consumers that cannot use a partial export.

    One malformed line rejects its entire file; other files still load. Raw purchases are written
    to ``<output>/purchases``, and rejected files are recorded in ``<output>/refused_files``.
    """
    parsed = parse_verbatim(read_lines(spark, input_path))
    first_errors = first_per_group(
        parsed.filter(~is_accepted()), ["file_name"], ["line_no"]
    )
    rejected_table = SnapshotTable(spark, f"{output}/refused_files", QUARANTINE_SCHEMA)
    rejected_files = rejected_table.replace(first_errors)
    accepted = skew_safe_anti_join(parsed, rejected_files.select("file_name"))
    purchases = SnapshotTable(spark, f"{output}/purchases", RAW_SCHEMA).replace(
        accepted
    )
    return StrictLoadResult(purchases, rejected_files)


def clean_load(spark: SparkSession, input_path: str, output: str) -> LoadResult:
    """Load valid lines into ``<output>/purchases`` as typed rows and quarantine malformed ones."""
    return write_parsed_records(
        parse_clean(read_lines(spark, input_path)),
        SnapshotTable(spark, f"{output}/purchases", CLEAN_SCHEMA),
        quarantine_table(spark, output, QUARANTINE_SCHEMA),
        rejected=_is_malformed(),
    )


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read purchases from a clean or strict load's output, falling back to plain Parquet."""
    return read_output(spark, path, "purchases")


def write_load_reports(
    spark: SparkSession, output: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> LoadReports:
    """Write ``<output>/months`` and ``<output>/customers`` using only the loaded purchases."""
    purchases = read_purchases(spark, output)
    customers = SnapshotTable(spark, f"{output}/customers", CUSTOMERS_SCHEMA).replace(
        reports.customer_summary(purchases, threshold)
    )
    months = SnapshotTable(spark, f"{output}/months", MONTHS_SCHEMA).replace(
        reports.monthly_overview(purchases, customers, threshold)
    )
    return LoadReports(months, customers)


def load_and_report(spark: SparkSession, input_path: str, output: str) -> LoadReports:
    """Run `clean_load` and then `write_load_reports`."""
    clean_load(spark, input_path, output)
    return write_load_reports(spark, output)


def quarantine(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write only the lines that `clean_load` rejects, with source location and rejection reason."""
    rejected = parse_clean(read_lines(spark, input_path)).filter(_is_malformed())
    return quarantine_table(spark, output, QUARANTINE_SCHEMA).replace(rejected)


def write_monthly_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> MonthlyReport:
    """Write the average amount by month and year, and the purchases above `threshold`.

    Lines are parsed as in `strict_load`, but a line without a finite amount or without a month and
    year is quarantined without rejecting its file. Each line is parsed once.
    """
    parsed = parse_verbatim(read_lines(spark, input_path))
    rejection_reason = when(~is_finite("tran_amount"), "bad_amount").when(
        col("year_text").isNull(), "bad_date"
    )
    validated = (
        reports.with_month_text(parsed)
        .withColumn("reason", coalesce("reason", rejection_reason))
        .withColumns(
            {c: when(~is_accepted(), col(c)) for c in ("line_no", "line_text")}
        )
        .drop("month_text", "year_text")
    )
    averages_table = SnapshotTable(spark, f"{output}/monthly_averages", AVERAGES_SCHEMA)
    high_value_table = SnapshotTable(spark, f"{output}/high_value", RAW_SCHEMA)
    rejected_table = quarantine_table(spark, output, QUARANTINE_SCHEMA)
    with cached(validated):
        purchases = validated.filter(is_accepted())
        return MonthlyReport(
            averages_table.replace(reports.average_by_month_text(purchases, threshold)),
            high_value_table.replace(reports.high_value(purchases, threshold)),
            rejected_table.replace(validated.filter(~is_accepted())),
        )


def _is_malformed() -> Column:
    return col("reason") != "header"
