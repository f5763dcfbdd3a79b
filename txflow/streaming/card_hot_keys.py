"""Daily hot message keys, tracked in state whose size is independent of key cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, to_date
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.frequent import find_heavy_hitters_per_group
from txflow.sources.topics import Topic
from txflow.storage.keyed import KeyedTable
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import make_table_sink

DAY_SCHEMA = (
    "arrival_date date, total bigint, items array<struct<item: string, count: bigint>>"
)


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    min_share: float = 0.01,
    max_error: float = 0.002,
) -> StreamingQuery:
    """Track keys with at least `min_share` of each day's keyed messages in ``<output>/days``.

    The state is one frequent-items sketch per day. Estimates never undercount, and overcount by
    at most `max_error` times the day's message count.
    """
    messages = source.stream(spark).withColumn("arrival_date", to_date("arrived_at"))
    daily_hot_keys = find_heavy_hitters_per_group(
        messages, ["arrival_date"], "msg_key", min_share, max_error
    )
    write_batch = make_table_sink(_days_table(spark, output))
    return start_query(
        daily_hot_keys, write_batch, output, schedule, "update", small_state=True
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per day and hot key."""
    return (
        _days_table(spark, output)
        .read()
        .select(
            "arrival_date",
            inline("items").alias("msg_key", "estimated_messages"),
            col("total").alias("day_messages"),
        )
    )


def _days_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/days", DAY_SCHEMA, ["arrival_date"])
