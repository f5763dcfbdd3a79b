"""Subcommands for batch load, merge and publish jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from txflow.cli.commands import (
    DATE_RANGE_OPTIONS,
    INPUT_OPTION,
    OUTPUT_OPTION,
    ROWS_OPTION,
    START_FROM_OPTION,
    CommandRegistry,
    option,
    show,
)
from txflow.plans.cards import loads as card_loads
from txflow.plans.cards.history import LedgerHistory
from txflow.plans.cards.ledger import Ledger
from txflow.plans.retail import loads as retail_loads
from txflow.plans.retail.refresh import MonthlySummary
from txflow.plans.statuses import publish
from txflow.plans.students.transcripts import write_transcripts
from txflow.plans.taxi import loads as taxi_loads
from txflow.plans.taxi.backfill import backfill_hourly
from txflow.plans.taxi.store import TripStore, read_trips
from txflow.plans.text.words import count_words_in_files
from txflow.records import HIGH_VALUE_THRESHOLD
from txflow.sources.topics import open_topic

command = CommandRegistry()

CARD_TOPIC_OPTION = option("--source", "topic of card messages", required=True)


@command(INPUT_OPTION, OUTPUT_OPTION)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write (word,count) lines to a new directory."""
    _print_counts(words=count_words_in_files(spark, args.input, args.output))


@command(INPUT_OPTION, OUTPUT_OPTION)
def card_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a dump of card records into a typed table and quarantine invalid records."""
    _print_counts(**card_loads.ingest(spark, args.input, args.output)._asdict())


@command(CARD_TOPIC_OPTION, OUTPUT_OPTION, START_FROM_OPTION)
def card_ledger_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected transactions from a topic into the ledger."""
    ledger = Ledger(spark, args.output)
    if args.start_from:
        ledger.start_from(spark.read.parquet(args.start_from))
    ledger.merge(open_topic(args.source).read(spark))
    _print_counts(ledger=ledger.read(), quarantine=ledger.quarantine.read())


@command(CARD_TOPIC_OPTION, OUTPUT_OPTION, START_FROM_OPTION)
def card_ledger_history(spark: SparkSession, args: Namespace) -> None:
    """Add a topic's messages to the transaction version history."""
    history = LedgerHistory(spark, args.output)
    if args.start_from:
        history.start_from(spark.read.parquet(args.start_from))
    history.add(open_topic(args.source).read(spark))
    _print_counts(versions=history.read(), quarantine=history.quarantine.read())


@command(INPUT_OPTION, OUTPUT_OPTION)
def retail_strict_load(spark: SparkSession, args: Namespace) -> None:
    """Load retail CSV files, rejecting any file that contains a malformed line."""
    _print_counts(**retail_loads.strict_load(spark, args.input, args.output)._asdict())


@command(INPUT_OPTION, OUTPUT_OPTION)
def retail_clean_load(spark: SparkSession, args: Namespace) -> None:
    """Load valid lines from retail CSV files and quarantine the rest."""
    _print_counts(**retail_loads.clean_load(spark, args.input, args.output)._asdict())


@command(option("--input", "retail files to load first"), OUTPUT_OPTION)
def retail_load_and_report(spark: SparkSession, args: Namespace) -> None:
    """Write monthly and customer purchase reports from a new or existing clean load."""
    if args.input:
        retail_loads.clean_load(spark, args.input, args.output)
    _print_counts(**retail_loads.write_load_reports(spark, args.output)._asdict())


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--threshold", "high-value limit", type=float, default=HIGH_VALUE_THRESHOLD),
)
def retail_monthly_report(spark: SparkSession, args: Namespace) -> None:
    """Write monthly averages and high-value purchases from retail CSV files."""
    report = retail_loads.write_monthly_report(
        spark, args.input, args.output, args.threshold
    )
    _print_counts(**report._asdict())


@command(INPUT_OPTION, OUTPUT_OPTION, START_FROM_OPTION, ROWS_OPTION)
def retail_monthly_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the monthly summary with new retail files."""
    summary = MonthlySummary(spark, args.output)
    if args.start_from:
        summary.start_from(spark.read.parquet(args.start_from))
    skipped_df = summary.add_files(args.input)
    if count := skipped_df.count():
        print(f"skipped {count} files whose names are already included:")
        show(skipped_df.orderBy("file_name", ascending=False), args)
    show(summary.read().orderBy("month_start", ascending=False), args)


@command(INPUT_OPTION, OUTPUT_OPTION)
def taxi_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load trip CSV files into a typed table and quarantine invalid records."""
    _print_counts(**taxi_loads.ingest(spark, args.input, args.output)._asdict())


@command(INPUT_OPTION, OUTPUT_OPTION)
def taxi_totals(spark: SparkSession, args: Namespace) -> None:
    """Aggregate trips from CSV files by pickup zone and payment type."""
    result = taxi_loads.write_batch_totals(spark, args.input, args.output)
    _print_counts(totals=result.totals)
    print("left out:")
    result.left_out.orderBy("reason").show(truncate=False)


@command(INPUT_OPTION, OUTPUT_OPTION, START_FROM_OPTION, ROWS_OPTION)
def taxi_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge trips from CSV files into the trip store, skipping duplicates."""
    store = TripStore(spark, args.output)
    if args.start_from:
        store.start_from(spark.read.parquet(args.start_from))
    show(store.merge(args.input).orderBy("pickup_date", ascending=False), args)


@command(INPUT_OPTION, OUTPUT_OPTION, *DATE_RANGE_OPTIONS)
def taxi_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill hourly trip counts and revenue per zone from stored trips."""
    trips_df = read_trips(spark, args.input)
    _print_counts(
        zone_hours=backfill_hourly(
            trips_df, args.output, args.first_date, args.last_date
        )
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--student", "only students of this name"),
    option("--email", "only students with this email"),
    option("--subject", "only this subject"),
    option("--country", "only students with a result from this country"),
)
def student_transcripts(spark: SparkSession, args: Namespace) -> None:
    """Write student transcripts from a Parquet table of exam results."""
    filters = args.student, args.email, args.subject, args.country
    transcripts_df = write_transcripts(
        spark.read.parquet(args.input), args.output, *filters
    )
    _print_counts(transcripts=transcripts_df)


@command(
    INPUT_OPTION,
    option("--broker", "kafka://host:port, or a folder of topics", required=True),
    option("--topic", "topic to send to", default=publish.DEFAULT_TOPIC),
    ROWS_OPTION,
)
def publish_statuses(spark: SparkSession, args: Namespace) -> None:
    """Publish statuses from a Parquet events table to a topic and show its status counts."""
    topic = publish.publish_statuses(
        spark.read.parquet(args.input), args.broker, args.topic
    )
    show(publish.count_statuses(spark, topic), args)


def _print_counts(**outputs: DataFrame) -> None:
    for name, df in outputs.items():
        print(f"{name}: {df.count()} rows")
