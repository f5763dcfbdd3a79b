"""Tests for folder-backed topics and Kafka topic logic that does not require a broker."""

from datetime import UTC, datetime

import pytest

from tests.support import assert_rows
from txflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)

OUTGOING_SCHEMA = "message_id bigint, msg_key string, msg_value string"


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/cards/").name == "cards"
    assert open_topic("kafka://a:1,b:2/cards") == KafkaTopic("cards", "a:1,b:2")
    assert open_topic("kafka:///cards").bootstrap_servers == "localhost:9092"
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")


def test_publish_with_delivery_id_is_idempotent(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    assert topic.read(spark).count() == 0
    for delivery_id in ("batch-1", "batch-1", None, None):
        topic.publish(
            spark.createDataFrame([(1, None, "a")], OUTGOING_SCHEMA), delivery_id
        )
    assert_rows(topic.read(spark).drop("arrived_at"), [(1, None, "a")] * 3)


def test_kafka_options(spark):
    topic = KafkaTopic("cards", "a:1", {"client.id": "enricher"})
    client_options = {"kafka.bootstrap.servers": "a:1", "kafka.client.id": "enricher"}
    assert topic.sink_options() == client_options | {"topic": "cards"}
    assert (
        topic.source_options(spark).items()
        >= (client_options | {"subscribe": "cards"}).items()
    )


def test_from_kafka_converts_records_to_messages(spark):
    arrived_at = datetime(2024, 3, 10, 2, 30)
    record = (None, "\xe9".encode(), 3, 2, arrived_at.replace(tzinfo=UTC))
    headers = [None, [("trace", b"7")], [("message_id", b"x")]]
    headers.append([("a", None), ("message_id", b"12")])
    records = spark.createDataFrame(
        [(*record, header) for header in headers],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    ids = [2 * 65536 + 3] * 3 + [12]
    assert_rows(
        from_kafka(records),
        [(message_id, None, "\xe9", arrived_at) for message_id in ids],
    )


def test_to_kafka_writes_message_id_as_header(spark):
    records = to_kafka(spark.createDataFrame([(12, "k", "v")], OUTGOING_SCHEMA))
    assert records.columns == ["key", "value", "headers"]
    assert_rows(records, [("k", "v", [("message_id", b"12")])])
