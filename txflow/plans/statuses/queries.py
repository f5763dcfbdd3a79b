"""Status publishing from the `events` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.statuses.publish import count_statuses, publish_statuses
from txflow.sources.tables import read_table
from txflow.storage.workspace import make_work_folder


def status_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish event statuses to a new file-backed topic and return message counts by status."""
    topic = publish_statuses(
        read_table(spark, data_dir, "events"), make_work_folder(spark, "topics")
    )
    return count_statuses(spark, topic)
