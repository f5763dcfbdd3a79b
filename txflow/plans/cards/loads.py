"""Batch ingestion of card message dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from txflow.plans.loading import LoadResult, quarantine_table, write_parsed_records
from txflow.records import is_accepted
from txflow.records.cards import QUARANTINE_SCHEMA, parse_messages
from txflow.sources.tables import is_parquet
from txflow.storage.tables import SnapshotTable

TRANSACTION_SCHEMA = (
    "message_id bigint, txn_number string, card_type string, amount double, "
    "account_number string, expiry string, transaction_time string"
)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a ``*.parquet`` topic dump, or from text files with one record per line.

    Text records have a null key, and their generated IDs are unique only within the run.
    """
    if is_parquet(path):
        return spark.read.parquet(path).select("message_id", "msg_key", "msg_value")
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("message_id"),
        lit(None).cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def ingest(spark: SparkSession, input_path: str, output_dir: str) -> LoadResult:
    """Load a dump's valid records into ``<output_dir>/transactions`` and quarantine the rest."""
    return write_parsed_records(
        parse_messages(read_dump(spark, input_path)),
        SnapshotTable(spark, f"{output_dir}/transactions", TRANSACTION_SCHEMA),
        quarantine_table(spark, output_dir, QUARANTINE_SCHEMA),
        rejected=~is_accepted(),
    )


def quarantine(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write only the messages that `ingest` rejects, verbatim, so that they can be replayed."""
    rejected_df = parse_messages(read_dump(spark, input_path)).filter(~is_accepted())
    return quarantine_table(spark, output_dir, QUARANTINE_SCHEMA).replace(rejected_df)
