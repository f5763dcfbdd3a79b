"""SCD Type 2 history of card transactions: every version with its validity interval."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, row_number, struct

from txflow.functions.clock import time_bucket_start
from txflow.operators.joins import skew_safe_semi_join
from txflow.plans.cards.ledger import (
    LEDGER_SCHEMA,
    parse_ledger_changes,
    message_quarantine_table,
    quarantine_new_rejects,
    to_seed_ledger_rows,
)
from txflow.storage.keyed import KeyedTable
from txflow.storage.tables import AppendTable
from txflow.storage.workspace import materialize

HISTORY_SCHEMA = (
    "txn_number string, version_no int, card_type string, amount double, account_number string, "
    "expiry timestamp_ntz, transaction_time timestamp_ntz, message_id bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)

_KEY_COLUMNS = ["txn_number", "version_no"]
_VALUE_COLUMNS = ["card_type", "amount", "account_number", "expiry", "transaction_time"]
# Seed rows are null in both columns, so they sort first.
_ORDER_COLUMNS = ["valid_from", "message_id"]


class LedgerHistory:
    """Transaction version history and its change log, stored under one directory.

    A duplicate adds no version, but can become one if a late-arriving message sorts before it. All
    messages are therefore logged in ``changes``, and version n of ``history`` rebuilds only the
    transactions in version n of that log. If a run stops between the two writes, the next run
    completes the rebuild.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.versions = KeyedTable(
            spark, f"{base_dir}/history", HISTORY_SCHEMA, _KEY_COLUMNS
        )
        self.changes = AppendTable(spark, f"{base_dir}/changes", LEDGER_SCHEMA)
        self.quarantine = message_quarantine_table(spark, base_dir)

    def start_from(self, booked_df: DataFrame) -> None:
        """Seed the history once with booked transactions. Fails if messages were added first."""
        self._catch_up()
        initial_version = {
            "version_no": lit(1),
            "valid_from": lit(None),
            "valid_to": lit(None),
        }
        self.versions.start_from(
            to_seed_ledger_rows(booked_df).withColumns(initial_version)
        )

    def add(self, messages_df: DataFrame) -> None:
        """Apply messages idempotently and in any order, quarantining the invalid ones."""
        self._catch_up()
        changes_df, rejected_df = parse_ledger_changes(messages_df)
        quarantine_new_rejects(self.quarantine, rejected_df)
        new_changes_df = changes_df.join(
            self.changes.read(), ["message_id", "arrived_at"], "left_anti"
        )
        self.changes.write(new_changes_df, self.versions.next_version())
        self._catch_up()

    def read(self) -> DataFrame:
        """Return all versions. `valid_from` is null for seed rows, `valid_to` for current rows."""
        return self.versions.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the ledger as of the wall-clock `timestamp`, inclusive, by message arrival."""
        as_of_time = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") <= as_of_time)
        not_superseded = isnull("valid_to") | (col("valid_to") > as_of_time)
        return (
            self.read()
            .filter(has_started & not_superseded)
            .select("txn_number", *_VALUE_COLUMNS)
        )

    def _catch_up(self) -> None:
        version = self.versions.next_version()
        if not self.changes.has_version(version):
            return
        changed_keys_df = (
            self.changes.read_version(version).select("txn_number").distinct()
        )
        changed_keys_df = materialize(changed_keys_df, "changed-numbers")
        existing_df = materialize(
            self.versions.lookup(changed_keys_df), "held-versions"
        )
        change_log_df = self.changes.read().withColumnRenamed(
            "arrived_at", "valid_from"
        )
        changes_df = skew_safe_semi_join(change_log_df, changed_keys_df)
        seed_df = existing_df.filter("message_id IS NULL").select(*changes_df.columns)
        rebuilt_df = materialize(
            _assign_version_numbers(seed_df.union(changes_df)), "versions"
        )
        self.versions.write(
            rebuilt_df,
            version,
            deleted=existing_df.join(rebuilt_df, _KEY_COLUMNS, "left_anti"),
        )


def _assign_version_numbers(changes_df: DataFrame) -> DataFrame:
    """Drop consecutive duplicates, then add `version_no` and `valid_to` per transaction.

    Deduplicating within each minute first keeps a constantly resent key from overloading a task.
    """
    deduplicated_df = _drop_consecutive_duplicates(
        changes_df, time_bucket_start(col("valid_from"), 1)
    )
    txn_window = Window.partitionBy("txn_number").orderBy(*_ORDER_COLUMNS)
    version_no = row_number().over(txn_window)
    valid_to = lead("valid_from").over(txn_window)
    return _drop_consecutive_duplicates(deduplicated_df).withColumns(
        {"version_no": version_no, "valid_to": valid_to}
    )


def _drop_consecutive_duplicates(
    changes_df: DataFrame, *partition_cols: Column
) -> DataFrame:
    values = struct(*_VALUE_COLUMNS)
    previous = lag(values).over(
        Window.partitionBy("txn_number", *partition_cols).orderBy(*_ORDER_COLUMNS)
    )
    return (
        changes_df.withColumn("new", ~values.eqNullSafe(previous))
        .filter("new")
        .drop("new")
    )
