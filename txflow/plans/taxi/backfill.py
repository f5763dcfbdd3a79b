"""Backfill hourly trip counts and revenue per pickup zone from stored trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from txflow.functions.clock import hour_start, in_date_range
from txflow.functions.numbers import finite_or_null, sum_or_zero
from txflow.storage.keyed import KeyedTable

HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, pu_location_id int, trips bigint, revenue double"
)


def backfill_hourly(
    trips: DataFrame,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Rebuild ``<output>/zone_hours`` for an inclusive date range, or for all dates by default.

    Stale rows in the range with no remaining source trips are deleted in the same commit; other
    dates are unchanged. Returns the full table.
    """
    table = _zone_hours_table(trips.sparkSession, output)
    hourly_totals = (
        trips.filter(in_date_range(col("pickup_time"), first_date, last_date))
        .groupBy(hour_start(col("pickup_time")).alias("hour_start"), "pu_location_id")
        .agg(
            count("*").alias("trips"),
            sum_or_zero(finite_or_null("total_amount")).alias("revenue"),
        )
    )
    table.replace_where(
        in_date_range(col("hour_start"), first_date, last_date), hourly_totals
    )
    return table.read()


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current state of ``<output>/zone_hours``."""
    return _zone_hours_table(spark, output).read()


def _zone_hours_table(spark: SparkSession, output: str) -> KeyedTable:
    key_cols = ["hour_start", "pu_location_id"]
    return KeyedTable(spark, f"{output}/zone_hours", HOURLY_SCHEMA, key_cols)
