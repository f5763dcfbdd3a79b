"""Trips and revenue per pickup hour, updated whenever late trips arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txflow.plans.taxi.arrivals import HOUR_SCHEMA, hourly_totals
from txflow.sources.lines import LandingFolder
from txflow.storage.keyed import KeyedTable
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import make_table_sink


def start(
    spark: SparkSession,
    source: LandingFolder,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
) -> StreamingQuery:
    """Upsert the running hourly totals of all landed files into ``<output>/hours``.

    Hours are never evicted from state, which grows by one row per hour (under 9,000 a year).
    """
    totals_df = hourly_totals(source.stream(spark))
    sink = make_table_sink(_get_hourly_totals_table(spark, output))
    return start_query(totals_df, sink, output, schedule, "update", small_state=True)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the current totals for each hour."""
    return _get_hourly_totals_table(spark, output).read()


def _get_hourly_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/hours", HOUR_SCHEMA, ["hour_start"])
