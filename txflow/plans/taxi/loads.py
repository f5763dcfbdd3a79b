"""Batch jobs that read a directory of trip CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, when

from txflow.functions.numbers import is_finite, sum_or_zero
from txflow.plans.loading import LoadResult, quarantine_table, write_parsed_records
from txflow.records import is_accepted
from txflow.records.trips import TRIP_SCHEMA, parse_lines
from txflow.sources.lines import LINE_SCHEMA, read_line_texts, read_lines
from txflow.storage.tables import SnapshotTable, write_routed

QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string, bad_field int"
TOTALS_SCHEMA = "pu_location_id int, payment_type int, trips bigint, revenue double, avg_fare double"


class TotalsResult(NamedTuple):
    """The written totals and the count of excluded `lines` per `reason`."""

    totals: DataFrame
    left_out: DataFrame


def ingest(spark: SparkSession, input_path: str, output_path: str) -> LoadResult:
    """Load parsed trips into ``<output_path>/trips`` and quarantine rejected lines."""
    return write_parsed_records(
        parse_lines(read_lines(spark, input_path)),
        SnapshotTable(spark, f"{output_path}/trips", TRIP_SCHEMA),
        quarantine_table(spark, output_path, QUARANTINE_SCHEMA),
        rejected=~is_accepted(),
    )


def quarantine(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write only the rejected lines, with the rejection reason and the first invalid field."""
    rejected_lines = parse_lines(read_lines(spark, input_path)).filter(~is_accepted())
    return quarantine_table(spark, output_path, QUARANTINE_SCHEMA).replace(
        rejected_lines
    )


def write_batch_totals(
    spark: SparkSession, input_path: str, output_path: str
) -> TotalsResult:
    """Write the trip count, revenue and average fare per pickup zone and payment type.

    Totals are written to ``<output_path>/totals``. Rejected lines and trips with a non-finite fare
    or total are counted by reason in the same aggregation and written to ``<output_path>/left_out``.
    """
    non_finite_reason = when(
        ~(is_finite("fare_amount") & is_finite("total_amount")), "not_finite"
    )
    aggregates = (
        parse_lines(read_line_texts(spark, input_path))
        .withColumn("reason", coalesce("reason", non_finite_reason))
        .groupBy(
            "reason",
            when(is_accepted(), col("pu_location_id")).alias("pu_location_id"),
            when(is_accepted(), col("payment_type")).alias("payment_type"),
        )
        .agg(
            count("*").alias("lines"),
            sum_or_zero("total_amount").alias("revenue"),
            avg("fare_amount").alias("avg_fare"),
        )
        .withColumn("trips", col("lines"))
    )
    totals_table = SnapshotTable(spark, f"{output_path}/totals", TOTALS_SCHEMA)
    excluded_table = SnapshotTable(
        spark, f"{output_path}/left_out", "reason string, lines bigint"
    )
    write_routed(
        aggregates, {totals_table: is_accepted(), excluded_table: ~is_accepted()}
    )
    return TotalsResult(totals_table.read(), excluded_table.read())
