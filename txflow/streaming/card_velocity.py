"""Velocity alerts for accounts with many transactions within a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from txflow.records.cards import parse_timestamped_transactions
from txflow.sources.topics import Topic
from txflow.storage.keyed import KeyedTable
from txflow.streaming.combining import map_side_combine
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import make_table_sink

WINDOW_SCHEMA = "account_number string, window_start timestamp_ntz, transactions bigint"

_WINDOW_KEY = ["window_start", "account_number"]


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    min_transactions: int = 3,
) -> StreamingQuery:
    """Write windows with at least `min_transactions` distinct transactions to ``<output>/alerts``.

    Each transaction number counts once per window, so retries and corrections do not inflate the
    count. Windows never expire: an arbitrarily late message can still update or trigger an alert.
    Storing transaction numbers as separate state rows, rather than one set per window, spreads a
    hot account across all tasks. Counts are also kept in state, so no table reads are needed.
    """
    window_start = window("event_time", length, slide).start.alias("window_start")
    windowed_txns = (
        parse_timestamped_transactions(source.stream(spark))
        .filter((col("txn_number") != "") & (col("account_number") != ""))
        .select("account_number", window_start, "txn_number")
    )
    alerts = (
        map_side_combine(windowed_txns)
        .dropDuplicates()
        .groupBy(*_WINDOW_KEY)
        .agg(count("*").alias("transactions"))
        .filter(col("transactions") >= min_transactions)
    )
    return start_query(
        alerts,
        make_table_sink(_alerts_table(spark, output)),
        output,
        schedule,
        "update",
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts written so far, each with its latest count."""
    return _alerts_table(spark, output).read()


def _alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/alerts", WINDOW_SCHEMA, _WINDOW_KEY)
