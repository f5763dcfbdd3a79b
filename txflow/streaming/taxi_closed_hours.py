"""Hourly trip totals with bounded state: each hour is emitted once, and late trips are dropped.

Spark's built-in watermark advances only between micro-batches, so the rows it drops depend on batch
size, and it does not report which they were. Here each file's watermark is derived from the latest
pickup in the files that landed before it, regardless of batch boundaries. The only state carried
between batches is the open hours, one of which holds that latest pickup, and the read progress of
the last landing.

A landing is the set of files sharing a modification time, such as the parts of a large file. It
advances the watermark only after all of its files have been read.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txflow.functions.clock import hour_start, minutes_interval
from txflow.functions.numbers import is_finite, sum_or_zero
from txflow.plans.taxi.arrivals import HOUR_SCHEMA
from txflow.records import is_accepted
from txflow.records.trips import parse_lines
from txflow.sources.lines import LandingFolder
from txflow.storage.tables import AppendTable, SnapshotTable
from txflow.storage.workspace import cached
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query

ARRIVALS_SCHEMA = f"{HOUR_SCHEMA}, last_pickup timestamp_ntz, fate string"
OPEN_HOURS_SCHEMA = f"{HOUR_SCHEMA}, last_pickup timestamp_ntz, watermark timestamp_ntz"
LANDING_SCHEMA = "landed_at timestamp_ntz, files_read bigint, unfinished boolean"


def start(
    spark: SparkSession,
    source: LandingFolder,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    delay_minutes: int = 10,
) -> StreamingQuery:
    """Append each hour to ``<output>/closed`` once a pickup is `delay_minutes` past its end.

    A pickup more than that delay after its file landed indicates a meter with an incorrect date.
    One such trip would close every earlier hour, so it is counted as misdated and does not advance
    the watermark. The session time zone must therefore match the meters'. Files with the same
    modification time that are in the folder together never cause each other's trips to be dropped.
    """
    # Keep non-trip lines with a null hour so that files without trips still count as read.
    is_trip = is_accepted() & is_finite("total_amount")
    pickup = when(is_trip, col("pickup_time"))
    delay = minutes_interval(delay_minutes)
    parsed_df = parse_lines(source.stream(spark)).select(
        "landed_at",
        "file_path",
        hour_start(pickup).alias("hour_start"),
        (pickup > col("landed_at") + delay).alias("misdated"),
        lit(1).alias("trips"),
        col("total_amount").alias("revenue"),
        pickup.alias("last_pickup"),
    )
    return start_query(
        parsed_df, partial(_close_hours, source, output, delay), output, schedule
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the emitted, dropped (late), pending and misdated trip counts for each hour.

    An hour is `closed` once the watermark has passed it, even if it had no trips by then. `trips`
    and `revenue` are the emitted totals, which never change.
    """

    def sum_trips_with_status(status: str) -> Column:
        return sum_or_zero(when(col("fate") == status, col("trips"))).alias(
            f"{status}_trips"
        )

    status_counts = map(sum_trips_with_status, ["accepted", "dropped", "misdated"])
    watermark = (
        _get_open_hours_table(spark, output).read().agg(F.max("watermark")).scalar()
    )
    return (
        _get_arrivals_table(spark, output)
        .read()
        .groupBy("hour_start")
        .agg(*status_counts)
        .join(_get_closed_hours_table(spark, output).read(), "hour_start", "left")
        .fillna(0, ["trips", "revenue"])
        .select(
            "hour_start",
            _is_hour_closed(watermark).alias("closed"),
            "trips",
            "revenue",
            "dropped_trips",
            (col("accepted_trips") - col("trips")).alias("pending_trips"),
            "misdated_trips",
        )
    )


def _close_hours(
    source: LandingFolder, output: str, delay: Column, batch: DataFrame, batch_id: int
) -> None:
    spark = batch.sparkSession
    arrivals_table = _get_arrivals_table(spark, output)
    open_hours_table = _get_open_hours_table(spark, output)
    prev_open_hours_df = open_hours_table.read_version(batch_id - 1)
    landing_table = _get_last_landing_table(spark, output)
    prev_landing_df = landing_table.read_version(
        batch_id - 1 if landing_table.has_version(batch_id - 1) else -1
    )
    with (
        cached(
            _aggregate_by_hour(batch, "landed_at", "file_path", "misdated")
        ) as subtotals_df,
        cached(
            _compute_watermarks(
                subtotals_df, prev_open_hours_df, prev_landing_df, delay
            )
        ) as watermarks_df,
    ):
        is_late = _is_hour_closed(col("watermark"))
        status = (
            when(col("misdated"), "misdated")
            .when(is_late, "dropped")
            .otherwise("accepted")
        )
        watermarked_df = subtotals_df.filter("hour_start IS NOT NULL").join(
            watermarks_df, "landed_at"
        )
        arrivals_table.write(
            _aggregate_by_hour(watermarked_df, status.alias("fate")), batch_id
        )
        landing_table.write(
            _progress(subtotals_df, prev_landing_df, source.files(spark)), batch_id
        )

        accepted_df = arrivals_table.read_version(batch_id).filter("fate = 'accepted'")
        hours_df = _aggregate_by_hour(
            accepted_df.unionByName(prev_open_hours_df, allowMissingColumns=True)
        )
        if landing_table.read_version(batch_id).filter("unfinished").isEmpty():
            batch_watermark_df = hours_df.agg(F.max("last_pickup") - delay)
        else:
            applied_watermarks_df = watermarks_df.select("watermark").union(
                prev_open_hours_df.select("watermark")
            )
            batch_watermark_df = applied_watermarks_df.agg(F.max("watermark"))
        hours_df = hours_df.withColumn("watermark", batch_watermark_df.scalar())
        _get_closed_hours_table(spark, output).write(
            hours_df.filter(_is_hour_closed(col("watermark"))), batch_id
        )
        open_hours_table.write(
            hours_df.filter(~_is_hour_closed(col("watermark"))), batch_id
        )


def _compute_watermarks(
    subtotals_df: DataFrame,
    prev_open_hours_df: DataFrame,
    prev_landing_df: DataFrame,
    delay: Column,
) -> DataFrame:
    """Compute the watermark for each landing in a batch. The window has at most one row per file."""
    candidate_watermark = F.max(when(~col("misdated"), col("last_pickup"))) - delay
    preceding_window = Window.orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_prev_landing = (
        col("landed_at") == prev_landing_df.agg(F.max("landed_at")).scalar()
    )
    initial_watermark = when(
        continues_prev_landing, prev_open_hours_df.agg(F.max("watermark")).scalar()
    ).otherwise(prev_open_hours_df.agg(F.max("last_pickup") - delay).scalar())
    landings_df = subtotals_df.groupBy("landed_at").agg(
        F.max(candidate_watermark).over(preceding_window).alias("in_batch")
    )
    return landings_df.select(
        "landed_at", greatest("in_batch", initial_watermark).alias("watermark")
    )


def _progress(
    subtotals_df: DataFrame, prev_landing_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return the batch's last landing, its count of files read, and whether any remain unread."""
    last_landed_at = coalesce(
        *(df.agg(F.max("landed_at")).scalar() for df in (subtotals_df, prev_landing_df))
    )
    batch_file_counts_df = subtotals_df.groupBy("landed_at").agg(
        count_distinct("file_path").alias("files_read")
    )
    return (
        batch_file_counts_df.unionByName(prev_landing_df.drop("unfinished"))
        .unionByName(files_df, allowMissingColumns=True)
        .groupBy("landed_at")
        .agg(F.sum("files_read").alias("files_read"), count("file_path").alias("files"))
        .filter(col("landed_at") == last_landed_at)
        .withColumn("unfinished", col("files_read") < col("files"))
    )


def _aggregate_by_hour(df: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    return df.groupBy("hour_start", *extra_group_cols).agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.max("last_pickup").alias("last_pickup"),
    )


def _is_hour_closed(watermark: Column) -> Column:
    return coalesce(watermark >= col("hour_start") + minutes_interval(60), lit(False))


def _get_arrivals_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/arrivals", ARRIVALS_SCHEMA)


def _get_open_hours_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/open", OPEN_HOURS_SCHEMA)


def _get_last_landing_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/last_landing", LANDING_SCHEMA)


def _get_closed_hours_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/closed", HOUR_SCHEMA)
