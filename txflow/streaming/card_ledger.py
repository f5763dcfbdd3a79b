"""Streaming upserts of card messages into the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txflow.plans.cards.ledger import Ledger
from txflow.sources.topics import Topic
from txflow.storage.workspace import cached
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    booked: DataFrame | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the ledger in `output`, seeding a new ledger from `booked`.

    Unlike the batch job, this job checkpoints its topic offsets in ``<output>/stream``. Batches
    do not read the ledger, and replays are idempotent because only the latest message for each
    transaction number takes effect.
    """
    ledger = Ledger(spark, output)
    if booked is not None:
        ledger.start_from(booked)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            ledger.append(batch)

    return start_query(source.stream(spark), merge_batch, f"{output}/stream", schedule)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the ledger with all processed messages merged in."""
    return Ledger(spark, output).read()
