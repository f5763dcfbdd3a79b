"""The ledger table: one row per transaction number, upserted from card messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from txflow.functions.fields import to_iso_time
from txflow.records import is_accepted
from txflow.records.cards import (
    QUARANTINE_SCHEMA,
    latest_per_transaction,
    parse_messages,
    filter_newer_messages,
)
from txflow.storage.keyed import KeyedTable
from txflow.storage.workspace import cached

LEDGER_SCHEMA = (
    "txn_number string, card_type string, amount double, account_number string, "
    "expiry timestamp_ntz, transaction_time timestamp_ntz, "
    "message_id bigint, arrived_at timestamp_ntz"
)


class Ledger:
    """A ledger table and its quarantine table, stored under one directory.

    Each row records the message that last updated it, and only a newer message can replace it.
    Applying messages is therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.rows = KeyedTable(
            spark,
            f"{base_dir}/ledger",
            LEDGER_SCHEMA,
            ["txn_number"],
            precedence=["arrived_at", "message_id"],
        )
        self.quarantine = message_quarantine_table(spark, base_dir)

    def start_from(self, booked_df: DataFrame) -> None:
        """Seed the ledger once with booked transactions. Fails if messages were applied first."""
        self.rows.start_from(to_seed_ledger_rows(booked_df))

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert new and corrected transactions, writing only those rows.

        Malformed messages and those without a transaction number are quarantined.
        """
        changes_df, rejected_df = parse_ledger_changes(messages_df)
        quarantine_new_rejects(self.quarantine, rejected_df)
        with cached(latest_per_transaction(changes_df)) as incoming_df:
            # Any message supersedes a seed row, so the scan can skip seed rows.
            has_message_id = col("message_id").isNotNull()
            existing_df = self.rows.lookup(
                incoming_df.select("txn_number"), where=has_message_id
            )
            self.rows.write(filter_newer_messages(incoming_df, existing_df))

    def append(self, messages_df: DataFrame) -> None:
        """Like `merge`, but without reading the ledger, for batches of mostly new messages.

        Stale messages are written too, and are superseded by the latest one at read time.
        """
        changes_df, rejected_df = parse_ledger_changes(messages_df)
        self.quarantine.write(rejected_df.dropDuplicates(["message_id"]))
        self.rows.write(latest_per_transaction(changes_df))

    def read(self) -> DataFrame:
        """Return the ledger. `last_message_id` is null for rows that no message has updated."""
        ledger_df = self.rows.read().drop("arrived_at")
        return ledger_df.withColumnRenamed("message_id", "last_message_id")


def parse_ledger_changes(messages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse messages into ledger rows and rejects (malformed or missing a transaction number)."""
    missing_key_reason = when(col("txn_number") == "", "no_txn_number")
    parsed_df = parse_messages(messages_df).withColumn(
        "reason", coalesce("reason", missing_key_reason)
    )
    timestamp_cols = {
        name: to_iso_time(col(name)) for name in ("expiry", "transaction_time")
    }
    changes_df = parsed_df.filter(is_accepted()).withColumns(timestamp_cols)
    return (
        changes_df.select(*StructType.fromDDL(LEDGER_SCHEMA).names),
        parsed_df.filter(~is_accepted()).select(
            *StructType.fromDDL(QUARANTINE_SCHEMA).names
        ),
    )


def to_seed_ledger_rows(booked_df: DataFrame) -> DataFrame:
    """Convert booked transactions to seed rows with null `message_id` and `arrived_at`."""
    return booked_df.withColumns({"message_id": lit(None), "arrived_at": lit(None)})


def message_quarantine_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the quarantine table, keyed by `message_id` to deduplicate redelivered messages."""
    return KeyedTable(
        spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA, ["message_id"]
    )


def quarantine_new_rejects(quarantine: KeyedTable, rejected_df: DataFrame) -> None:
    """Write the rejected messages that are not already quarantined."""
    with cached(rejected_df):
        existing_df = quarantine.lookup(rejected_df.select("message_id"))
        quarantine.write(rejected_df.join(existing_df, "message_id", "left_anti"))
