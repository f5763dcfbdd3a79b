"""Publish status events and count the delivered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from txflow.sources.topics import Topic, open_topic

DEFAULT_TOPIC = "status-events"


def publish_statuses(
    events: DataFrame, broker: str, topic_name: str = DEFAULT_TOPIC
) -> Topic:
    """Publish each non-null `event_type` as one message and return the topic.

    `broker` is ``kafka://host:port`` or a directory of file-backed topics. Messages have no key,
    which prevents a frequent status from causing partition skew.
    """
    topic = open_topic(f"{broker.rstrip('/')}/{topic_name}")
    topic.publish(
        events.filter(col("event_type").isNotNull()).select(
            col("event_id").alias("message_id"),
            lit(None).cast("string").alias("msg_key"),
            col("event_type").alias("msg_value"),
        )
    )
    return topic


def count_statuses(spark: SparkSession, topic: Topic) -> DataFrame:
    """Count the topic's messages by status."""
    return (
        topic.read(spark)
        .groupBy(col("msg_value").alias("status"))
        .agg(count("*").alias("messages"), lit(topic.name).alias("topic"))
    )
