"""Hourly card totals that close after a grace period, with late messages stored separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from txflow.functions.clock import hour_start, minutes_interval
from txflow.functions.numbers import is_finite, sum_or_zero
from txflow.records.cards import parse_timestamped_transactions
from txflow.sources.topics import MESSAGE_SCHEMA, Topic
from txflow.storage.keyed import KeyedTable
from txflow.storage.tables import AppendTable
from txflow.storage.workspace import cached
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import add_to

TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, card_type string, transactions bigint, total_amount double, "
    "late_transactions bigint"
)


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    grace_minutes: int = 10,
) -> StreamingQuery:
    """Maintain ``<output>/totals`` per hour and card type; send late messages to ``<output>/late``.

    A message is late if it reached the topic more than `grace_minutes` after its event-time hour
    ended. Unlike a watermark, this rule is deterministic regardless of batching or replay, and
    late messages can be counted and retained instead of dropped.
    """
    totals = _totals_table(spark, output)
    late_messages = _late_messages_table(spark, output)
    is_late = col("late")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_messages.write(batch.filter(is_late).select("message.*"), batch_id)
            subtotals = batch.groupBy(*totals.key).agg(
                count_if(~is_late).alias("transactions"),
                sum_or_zero(when(~is_late, col("amount"))).alias("total_amount"),
                count_if(is_late).alias("late_transactions"),
            )
            add_to(totals, subtotals, batch_id)

    messages = source.stream(spark)
    transactions = (
        parse_timestamped_transactions(messages)
        .filter(is_finite("amount"))
        .withColumn("hour_start", hour_start(col("event_time")))
        .withColumn(
            "late",
            col("arrived_at")
            > col("hour_start") + minutes_interval(60 + grace_minutes),
        )
        .withColumn("message", when(is_late, struct(*messages.columns)))
        .select(*totals.key, "amount", "late", "message")
    )
    return start_query(transactions, write_batch, output, schedule)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the current hourly totals."""
    return _totals_table(spark, output).read()


def read_late(spark: SparkSession, output: str) -> DataFrame:
    """Return the raw messages that arrived after their hourly window closed."""
    return _late_messages_table(spark, output).read()


def _totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/totals", TOTALS_SCHEMA, ["hour_start", "card_type"]
    )


def _late_messages_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/late", MESSAGE_SCHEMA)
