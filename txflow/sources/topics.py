"""Topics with string keys and values, backed by Kafka or by a folder of Parquet files.

Both backends return `message_id`, `msg_key`, `msg_value` and `arrived_at`, so jobs can use them
interchangeably.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    struct,
)

from txflow.functions.clock import utc_instant_to_ntz
from txflow.sources.tables import DEFAULT_FILES_PER_BATCH, watch_folder
from txflow.storage import filesystem

MESSAGE_SCHEMA = (
    "message_id bigint, msg_key string, msg_value string, arrived_at timestamp_ntz"
)

KAFKA_SCHEME = "kafka://"

# Default broker, client ID and topics for jobs that do not specify their own.
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
DEFAULT_CLIENT_ID = "kafka-streams-client-0"
DEFAULT_SOURCE = f"{KAFKA_SCHEME}{DEFAULT_BOOTSTRAP_SERVERS}/input_topic"
DEFAULT_SINK = f"{KAFKA_SCHEME}{DEFAULT_BOOTSTRAP_SERVERS}/output_topic"

_ID_HEADER = "message_id"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each delivery is committed atomically as a subfolder."""

    path: str
    max_files_per_batch: int = DEFAULT_FILES_PER_BATCH

    @property
    def name(self) -> str:
        """The topic name, taken from the last path component."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current messages. The result is empty if nothing has been published yet."""
        paths = [self.path] if filesystem.exists(spark, self.path) else []
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages."""
        reader = watch_folder(spark, self.max_files_per_batch)
        return reader.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Append `message_id`, `msg_key` and `msg_value` rows. Idempotent given a `delivery_id`."""
        spark = messages_df.sparkSession
        target_path = f"{self.path}/delivery-{delivery_id or uuid.uuid4().hex}"
        if filesystem.exists(spark, target_path):
            return
        arrived_at = utc_instant_to_ntz(current_timestamp()).alias("arrived_at")
        staging_path = filesystem.pending_path(self.path)
        messages_df.select(
            "message_id", "msg_key", "msg_value", arrived_at
        ).write.parquet(staging_path)
        filesystem.publish(spark, staging_path, target_path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `client_settings` are Kafka client properties such as ``client.id``."""

    name: str
    bootstrap_servers: str = DEFAULT_BOOTSTRAP_SERVERS
    client_settings: Mapping[str, str] = field(default_factory=dict)
    max_messages_per_batch: int = 50_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current messages."""
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options(spark)).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages."""
        reader = spark.readStream.format("kafka").options(**self.source_options(spark))
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch).load()
        )

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish `message_id`, `msg_key` and `msg_value` rows with at-least-once semantics.

        Spark's Kafka writer is not transactional, so a retry resends the messages. Consumers
        can deduplicate on the ``message_id`` header.
        """
        to_kafka(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return reader options. Offset ranges are split so a hot partition can use all cores."""
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def sink_options(self) -> dict[str, str]:
        """Return writer options."""
        return {**self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.client_settings}
        return {f"kafka.{key}": value for key, value in settings.items()}


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str, client_settings: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for ``kafka://host:port[,host:port]/name``, else a `FolderTopic`."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not name:
        raise ValueError(f"{uri} names no topic")
    return KafkaTopic(name, servers or DEFAULT_BOOTSTRAP_SERVERS, client_settings or {})


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Records published by txflow keep the ID from their header. Other records get an ID that is
    unique within the topic and monotonically increasing within a partition.
    """
    id_headers = F.filter("headers", lambda header: header["key"] == _ID_HEADER)
    published_id = get(id_headers, 0)["value"].cast("string").try_cast("bigint")
    fallback_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records_df.select(
        coalesce(published_id, fallback_id).alias("message_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        utc_instant_to_ntz(col("timestamp")).alias("arrived_at"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing `message_id` in a header."""
    message_id = col("message_id").cast("string").cast("binary")
    header = struct(lit(_ID_HEADER).alias("key"), message_id.alias("value"))
    return messages_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(header).alias("headers"),
    )
