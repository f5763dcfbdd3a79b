"""File reports on the `retail_lines` and `taxi_lines` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.files import reports
from txflow.records import retail, trips
from txflow.sources.tables import read_table


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, header and rejected lines of every retail and trip file."""
    retail_df = retail.parse_clean(read_table(spark, data_dir, "retail_lines"))
    taxi_df = trips.parse_lines(read_table(spark, data_dir, "taxi_lines"))
    return reports.build_load_audit(retail_df, "retail").union(
        reports.build_load_audit(taxi_df, "taxi")
    )


def file_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of every trip file."""
    return reports.preview_files(read_table(spark, data_dir, "taxi_lines"))
