"""Streaming deduplication of card records, regardless of how often or late a producer retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, substring_index
from pyspark.sql.streaming import StreamingQuery

from txflow.records.cards import TEXT_FIELDS, parse_transactions
from txflow.sources.topics import Topic
from txflow.storage.tables import AppendTable
from txflow.streaming.first_seen import deduplicate_stream
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import make_table_sink


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
) -> StreamingQuery:
    """Append the first occurrence of each record to ``<output>/records``.

    Records are duplicates if their trimmed fields match as strings, so a correction is a new
    record. Retries have no time limit, so every record is retained in on-disk state.
    """
    records = parse_transactions(source.stream(spark)).select(
        concat_ws(",", *TEXT_FIELDS).alias("record_text")
    )
    deduplicated = deduplicate_stream(records).withColumn(
        "txn_number", substring_index("record_text", ",", 1)
    )
    return start_query(
        deduplicated,
        make_table_sink(_records_table(spark, output)),
        output,
        schedule,
        "update",
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the distinct records written so far."""
    return _records_table(spark, output).read()


def _records_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark, f"{output}/records", "record_text string, txn_number string"
    )
