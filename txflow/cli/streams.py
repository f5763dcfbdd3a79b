"""Subcommands for the streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from txflow.cli.commands import (
    INPUT_OPTION,
    OUTPUT_OPTION,
    ROWS_OPTION,
    START_FROM_OPTION,
    CommandRegistry,
    max_error,
    name_and_value,
    option,
    show,
)
from txflow.sources.lines import LandingFolder
from txflow.sources.tables import DEFAULT_FILES_PER_BATCH
from txflow.sources.topics import (
    DEFAULT_CLIENT_ID,
    DEFAULT_SINK,
    DEFAULT_SOURCE,
    Topic,
    open_topic,
)
from txflow.streaming import (
    card_account_totals,
    card_alerts,
    card_dedup,
    card_enrich,
    card_hot_keys,
    card_hourly_totals,
    card_ledger,
    card_sessions,
    card_velocity,
    taxi_busy_zones,
    taxi_closed_hours,
    taxi_hourly_totals,
    word_counts,
)
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, follow_until_signal

command = CommandRegistry()

SCHEDULE_OPTIONS = (
    option(
        "--commit-interval",
        "time between batches",
        default=CONTINUOUSLY.commit_interval,
    ),
    option(
        "--until-caught-up", "stop when the present input is done", action="store_true"
    ),
)
SOURCE_OPTIONS = (
    option(
        "--source",
        "kafka://host:port/topic, or a folder of messages",
        default=DEFAULT_SOURCE,
    ),
    option(
        "--client-id",
        "name by which the brokers know this job",
        default=DEFAULT_CLIENT_ID,
    ),
    option(
        "--kafka",
        "Kafka client property",
        action="append",
        type=name_and_value,
        metavar="K=V",
    ),
)
LANDING_OPTIONS = (
    INPUT_OPTION,
    option(
        "--files-per-batch",
        "most files in a batch",
        type=int,
        default=DEFAULT_FILES_PER_BATCH,
    ),
)
FORWARDING_OPTIONS = (
    *SOURCE_OPTIONS,
    option("--sink", "topic to publish to", default=DEFAULT_SINK),
    option("--state", "folder for progress and quarantine", required=True),
    option(
        "--application-id",
        "name to resume by",
        default=card_enrich.DEFAULT_APPLICATION_ID,
    ),
)


@command(*FORWARDING_OPTIONS, *SCHEDULE_OPTIONS)
def stream_card_enrich(spark: SparkSession, args: Namespace) -> None:
    """Forward card transactions to another topic with their amounts increased by 10 percent."""
    source = _topic_from_args(args.source, args)
    sink = _topic_from_args(args.sink, args)
    query = card_enrich.start(
        spark, source, sink, args.state, args.application_id, _schedule_from_args(args)
    )
    follow_until_signal(query)


@command(*FORWARDING_OPTIONS, ROWS_OPTION)
def audit_card_enrich(spark: SparkSession, args: Namespace) -> None:
    """Reconcile daily counts of received, forwarded and quarantined messages."""
    received_df = _topic_from_args(args.source, args).read(spark)
    forwarded_df = _topic_from_args(args.sink, args).read(spark)
    quarantined_df = card_enrich.read_quarantine(spark, args.state, args.application_id)
    daily_counts_df = card_enrich.reconcile(received_df, forwarded_df, quarantined_df)
    show(daily_counts_df.orderBy("arrival_date", ascending=False), args)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, START_FROM_OPTION, *SCHEDULE_OPTIONS)
def stream_card_ledger(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected transactions into the stored ledger as they arrive."""
    initial_ledger_df = spark.read.parquet(args.start_from) if args.start_from else None
    source = _topic_from_args(args.source, args)
    query = card_ledger.start(
        spark, source, args.output, _schedule_from_args(args), initial_ledger_df
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stream of card records."""
    query = card_dedup.start(
        spark,
        _topic_from_args(args.source, args),
        args.output,
        _schedule_from_args(args),
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_hourly_totals(spark: SparkSession, args: Namespace) -> None:
    """Aggregate card transactions by hour and card type, storing late arrivals separately."""
    query = card_hourly_totals.start(
        spark,
        _topic_from_args(args.source, args),
        args.output,
        _schedule_from_args(args),
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_account_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running total per account, including corrections."""
    source = _topic_from_args(args.source, args)
    query = card_account_totals.start(
        spark, source, args.output, _schedule_from_args(args)
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_velocity(spark: SparkSession, args: Namespace) -> None:
    """Alert on accounts with three or more transactions within ten minutes."""
    query = card_velocity.start(
        spark,
        _topic_from_args(args.source, args),
        args.output,
        _schedule_from_args(args),
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each account's transactions into spending sessions."""
    query = card_sessions.start(
        spark,
        _topic_from_args(args.source, args),
        args.output,
        _schedule_from_args(args),
    )
    follow_until_signal(query)


@command(
    *SOURCE_OPTIONS,
    option("--ledger", "Parquet ledger table", required=True),
    OUTPUT_OPTION,
    *SCHEDULE_OPTIONS
)
def stream_card_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on high-value transactions that exceed the account's maximum ledger amount."""
    source = _topic_from_args(args.source, args)
    ledger_df = spark.read.parquet(args.ledger)
    query = card_alerts.start(
        spark, source, ledger_df, args.output, _schedule_from_args(args)
    )
    follow_until_signal(query)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_card_hot_keys(spark: SparkSession, args: Namespace) -> None:
    """Track the most frequent message keys per day."""
    query = card_hot_keys.start(
        spark,
        _topic_from_args(args.source, args),
        args.output,
        _schedule_from_args(args),
    )
    follow_until_signal(query)


@command(*LANDING_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_taxi_hourly_totals(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of trip files and maintain hourly totals, updating them for late trips."""
    query = taxi_hourly_totals.start(
        spark, _landing_folder_from_args(args), args.output, _schedule_from_args(args)
    )
    follow_until_signal(query)


@command(
    *LANDING_OPTIONS,
    OUTPUT_OPTION,
    option("--delay-minutes", "watermark", type=int, default=10),
    *SCHEDULE_OPTIONS
)
def stream_taxi_closed_hours(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of trip files and emit each hour's totals once."""
    source = _landing_folder_from_args(args)
    trigger_config = _schedule_from_args(args)
    query = taxi_closed_hours.start(
        spark, source, args.output, trigger_config, args.delay_minutes
    )
    follow_until_signal(query)


@command(*LANDING_OPTIONS, OUTPUT_OPTION, max_error(0.01), *SCHEDULE_OPTIONS)
def stream_taxi_busy_zones(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of trip files and estimate each day's busiest pickup zones."""
    source = _landing_folder_from_args(args)
    query = taxi_busy_zones.start(
        spark, source, args.output, _schedule_from_args(args), args.max_error
    )
    follow_until_signal(query)


@command(*LANDING_OPTIONS, OUTPUT_OPTION, *SCHEDULE_OPTIONS)
def stream_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of text files and publish updated word counts."""
    lines_df = (
        _landing_folder_from_args(args)
        .stream(spark)
        .withColumnRenamed("line_text", "text")
    )
    query = word_counts.start(lines_df, args.output, _schedule_from_args(args))
    follow_until_signal(query)


def _topic_from_args(address: str, args: Namespace) -> Topic:
    return open_topic(address, {"client.id": args.client_id, **dict(args.kafka or [])})


def _landing_folder_from_args(args: Namespace) -> LandingFolder:
    return LandingFolder(args.input, args.files_per_batch)


def _schedule_from_args(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.commit_interval, args.until_caught_up)
