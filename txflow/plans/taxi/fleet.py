"""Fleet utilization based on concurrent trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
)

from txflow.functions.clock import hour_start, minutes_interval, minutes_between
from txflow.operators.running import with_running_total

MAX_TRIP_MINUTES = 24 * 60


def hourly_utilization(trips: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and occupied minutes per clock hour with any trip.

    A trip spans the half-open interval [pickup, drop-off). Trips with a non-positive duration or
    lasting over a day are excluded as meter faults. Trips are split at hour boundaries, so each
    hour is an independent sweep line over its start and end events.
    """
    pickup = col("pickup_time")
    dropoff = col("dropoff_time")
    hour = col("hour_start")
    num_hours = ceil(minutes_between(hour_start(pickup), dropoff) / 60).cast("int")
    start = greatest(pickup, hour)
    end = least(dropoff, hour + minutes_interval(60))
    boundary_events = array(
        struct(start, lit(1), minutes_between(start, end)),
        struct(end, lit(-1), lit(0.0)),
    )
    concurrency_deltas = (
        trips.filter(
            (dropoff > pickup)
            & (dropoff <= pickup + minutes_interval(MAX_TRIP_MINUTES))
        )
        .select(
            pickup, dropoff, explode(sequence(lit(0), num_hours - 1)).alias("later")
        )
        .withColumn(
            "hour_start", hour_start(pickup) + make_dt_interval(hours=col("later"))
        )
        .select(hour, inline(boundary_events).alias("time", "change", "minutes"))
        .groupBy(hour, "time")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("begun"),
            F.sum("minutes").alias("minutes"),
        )
    )
    return (
        with_running_total(concurrency_deltas, ["hour_start"], "time", "change")
        .groupBy(hour)
        .agg(
            F.sum("begun").alias("active_trips"),
            F.max("running").alias("peak_trips"),
            F.min(struct(-col("running"), "time"))["time"].alias("peak_time"),
            F.sum("minutes").alias("occupied_minutes"),
        )
    )
