"""Helpers for starting and monitoring streaming queries."""

import logging
import signal
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txflow import settings
from txflow.storage import filesystem

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Keep state that grows with the data on disk, and checkpoint only its changelog.
# Row count tracking is disabled because it costs a lookup on every write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PROGRESS = "_progress"
_POLL_SECONDS = 1
_STOP_GRACE_SECONDS = 10


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings: run at a fixed interval, or process available data and stop."""

    commit_interval: str = "10 seconds"
    until_caught_up: bool = False


CONTINUOUSLY = TriggerConfig()
AVAILABLE_NOW = TriggerConfig(until_caught_up=True)


def start_query(
    df: DataFrame,
    handle_batch: BatchHandler,
    output: str,
    schedule: TriggerConfig,
    output_mode: str = "append",
    small_state: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch of `df` to `handle_batch`, checkpointing to ``<output>/_progress``.

    After a failure, the last batch is replayed with the same id and rows, so the handler must be
    idempotent. The query is named after `output`, which prevents a session from running two
    queries on the same folder.

    Set `small_state` when the state is one row per hour or day. It then uses only a few partitions,
    because every batch commits one file per partition and a large cluster has thousands of them.
    """
    _require_new_or_resumable(df.sparkSession, output)
    writer = (
        df.writeStream.queryName(output)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/{_PROGRESS}")
        .foreachBatch(handle_batch)
    )
    if schedule.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=schedule.commit_interval)
    # A query copies the session's settings when it starts.
    with settings.applied(
        df.sparkSession, _get_state_store_settings(df.sparkSession, small_state)
    ):
        return writer.start()


def monitor_queries(
    *queries: StreamingQuery, should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Log each batch until the queries end or `should_stop` is true. Stop all if any one fails."""
    last_logged_batch = {query.id: -1 for query in queries}
    running = list(queries)
    try:
        while running and not should_stop():
            query = running.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                running.append(query)
            last_logged_batch[query.id] = _log_batch_progress(
                query, after=last_logged_batch[query.id]
            )
        _await_active_batches(running)
    finally:
        for query in queries:
            query.stop()


def follow_until_signal(*queries: StreamingQuery) -> None:
    """Run `monitor_queries`, stopping on Ctrl-C or SIGTERM. Must be called from the main thread.

    The handler only records the signal: raising an exception mid-call would break the JVM
    connection that is needed to stop the queries.
    """
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        monitor_queries(*queries, should_stop=lambda: bool(received_signals))
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _await_active_batches(queries: list[StreamingQuery]) -> None:
    """Wait up to the grace period for in-flight batches to finish.

    A batch that takes longer is interrupted when its query stops and is replayed on restart.
    """
    deadline = time.monotonic() + _STOP_GRACE_SECONDS
    while time.monotonic() < deadline and any(
        q.status["isTriggerActive"] for q in queries
    ):
        time.sleep(0.1)


def _require_new_or_resumable(spark: SparkSession, output: str) -> None:
    """Raise if `output` is non-empty but has no checkpoint.

    Without a checkpoint, batch ids restart at 0 and new batches would be mistaken for replays.
    """
    names = filesystem.list_names(spark, output)
    if names and _PROGRESS not in names:
        raise FileExistsError(
            f"{output} is not empty and holds no progress to resume from"
        )


def _get_state_store_settings(spark: SparkSession, small_state: bool) -> dict[str, str]:
    if small_state:
        return {
            settings.SHUFFLE_PARTITIONS: spark.conf.get(
                settings.SMALL_STATE_PARTITIONS, "4"
            )
        }
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if settings.is_local(spark):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        defaults[settings.SHUFFLE_PARTITIONS] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings.get_unset_defaults(spark, defaults)


def _log_batch_progress(query: StreamingQuery, after: int) -> int:
    """Log batches with an id greater than `after` and return the last id logged."""
    latest = query.lastProgress
    if latest is None or latest.batchId <= after:
        return after
    # Fetching the progress history is slow, so only do it if several batches ran between polls.
    for progress in [latest] if latest.batchId == after + 1 else query.recentProgress:
        if progress.batchId > after and "addBatch" in progress.durationMs:
            after = progress.batchId
            metrics = [row.asDict() for row in progress.observedMetrics.values()]
            logger.info(
                "%s: batch %d processed %d rows in %d ms %s",
                query.name,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                metrics or "",
            )
    return after
