"""Streaming jobs that replay a table from a data folder until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txflow.sources.tables import read_table, stream_table, table_path
from txflow.sources.topics import FolderTopic
from txflow.storage.workspace import make_work_folder
from txflow.streaming import (
    card_account_totals,
    card_alerts,
    card_dedup,
    card_enrich,
    card_hot_keys,
    card_hourly_totals,
    card_ledger,
    card_sessions,
    card_velocity,
    word_counts,
)
from txflow.streaming.runner import AVAILABLE_NOW, monitor_queries


def card_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward card messages with scaled amounts and return the output topic's contents."""
    folder = make_work_folder(spark, "card-enrich")
    sink = FolderTopic(f"{folder}/enriched")
    monitor_queries(
        card_enrich.start(
            spark, _card_topic(data_dir), sink, folder, schedule=AVAILABLE_NOW
        )
    )
    return sink.read(spark).select(
        "message_id", "msg_key", col("msg_value").alias("out_value")
    )


def card_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated card records."""
    output = make_work_folder(spark, "card-dedup")
    monitor_queries(
        card_dedup.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_dedup.read(spark, output)


def card_hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time totals and late message counts per hour and card type."""
    output = make_work_folder(spark, "card-hours")
    monitor_queries(
        card_hourly_totals.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_hourly_totals.read(spark, output)


def card_account_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total with all corrections applied."""
    output = make_work_folder(spark, "card-accounts")
    monitor_queries(
        card_account_totals.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_account_totals.read(spark, output)


def card_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream card messages into a stored copy of the ledger and return the result."""
    output = make_work_folder(spark, "card-ledger")
    initial_ledger = read_table(spark, data_dir, "card_ledger")
    monitor_queries(
        card_ledger.start(
            spark, _card_topic(data_dir), output, AVAILABLE_NOW, initial_ledger
        )
    )
    return card_ledger.read(spark, output)


def card_velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which an account made three or more transactions."""
    output = make_work_folder(spark, "card-velocity")
    monitor_queries(
        card_velocity.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_velocity.read(spark, output)


def card_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's spending sessions."""
    output = make_work_folder(spark, "card-sessions")
    monitor_queries(
        card_sessions.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_sessions.read(spark, output)


def card_high_value_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value messages that exceed their account's maximum ledger amount."""
    output = make_work_folder(spark, "card-alerts")
    ledger = read_table(spark, data_dir, "card_ledger")
    monitor_queries(
        card_alerts.start(spark, _card_topic(data_dir), ledger, output, AVAILABLE_NOW)
    )
    return card_alerts.read(spark, output)


def card_hot_keys_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 1% of a day's messages."""
    output = make_work_folder(spark, "card-hot-keys")
    monitor_queries(
        card_hot_keys.start(spark, _card_topic(data_dir), output, AVAILABLE_NOW)
    )
    return card_hot_keys.read(spark, output)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each word in the documents."""
    output = make_work_folder(spark, "word-counts")
    monitor_queries(
        word_counts.start(
            stream_table(spark, data_dir, "documents"), output, AVAILABLE_NOW
        )
    )
    return word_counts.read(spark, output)


def _card_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "card_messages"))
