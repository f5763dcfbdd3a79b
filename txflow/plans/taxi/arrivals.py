"""Hourly totals and late-arriving data reports on raw trip lines, by pickup hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from txflow.functions.clock import hour_start, minutes_interval, minutes_between
from txflow.functions.numbers import is_finite, sum_or_zero
from txflow.records.trips import parse_trips

HOUR_SCHEMA = "hour_start timestamp_ntz, trips bigint, revenue double"
# Ten minutes, an hour, six hours, a day and a week.
DEFAULT_WAIT_MINUTES = (10, 60, 360, 1440, 10080)


def hourly_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count trips with a finite total and sum their revenue per pickup hour (batch or stream)."""
    return (
        parse_trips(lines)
        .filter(is_finite("total_amount"))
        .groupBy(hour_start(col("pickup_time")).alias("hour_start"), *group_cols)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def late_arrivals(
    lines: DataFrame, wait_minutes: Sequence[int] = DEFAULT_WAIT_MINUTES
) -> DataFrame:
    """Measure the trips and revenue missed if each hour is finalized `wait_minutes` after it ends.

    A trip is late if its file's `landed_at` is after that cutoff. Use the results to choose the
    allowed lateness for hourly totals.
    """
    delay = minutes_between(col("hour_start") + minutes_interval(60), col("landed_at"))
    arrivals = hourly_totals(lines, "landed_at").withColumn("delay", delay)
    is_late = col("delay") > col("wait_minutes")
    late_trips = sum_or_zero(when(is_late, col("trips")))
    return (
        arrivals.withColumn("wait_minutes", explode(lit(sorted(set(wait_minutes)))))
        .groupBy("wait_minutes")
        .agg(
            F.sum("trips").alias("trips"),
            late_trips.alias("late_trips"),
            (late_trips / F.sum("trips")).alias("late_share"),
            sum_or_zero(when(is_late, col("revenue"))).alias("late_revenue"),
        )
    )
