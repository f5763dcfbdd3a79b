"""Session configuration accessors, and helpers for job defaults and temporary overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT = "spark.txflow.broadcastLimitBytes"
TASK_VALUE_LIMIT = "spark.txflow.taskValueLimit"
SMALL_STATE_PARTITIONS = "spark.txflow.smallStatePartitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a DataFrame that a job may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(64 * 1024 * 1024)))


def task_value_limit(spark: SparkSession) -> int:
    """Return the maximum number of distinct values per group that a single task may process."""
    return int(spark.conf.get(TASK_VALUE_LIMIT, str(500_000)))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
