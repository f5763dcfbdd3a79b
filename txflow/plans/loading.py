"""Helpers shared by the ingestion jobs of all feeds."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from txflow.records import is_accepted
from txflow.storage.tables import SnapshotTable, write_routed


class LoadResult(NamedTuple):
    """The outputs of an ingestion job, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame


def quarantine_table(
    spark: SparkSession, output_dir: str, schema: str
) -> SnapshotTable:
    """Return the table that stores a job's rejected records."""
    return SnapshotTable(spark, f"{output_dir}/quarantine", schema)


def write_parsed_records(
    parsed_df: DataFrame,
    table: SnapshotTable,
    quarantine: SnapshotTable,
    rejected: Column,
) -> LoadResult:
    """Write accepted records to `table` and rows matching `rejected` to `quarantine` in one pass."""
    write_routed(parsed_df, {table: is_accepted(), quarantine: rejected})
    return LoadResult(table.read(), quarantine.read())
