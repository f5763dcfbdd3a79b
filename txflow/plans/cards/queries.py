"""Card jobs and reports on the `card_messages` and `card_ledger` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.cards import loads, reports
from txflow.plans.cards.history import LedgerHistory
from txflow.plans.cards.ledger import Ledger
from txflow.sources.tables import read_table, table_path
from txflow.storage.workspace import make_work_folder


def card_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message dump and return the typed transactions."""
    dump_path = table_path(data_dir, "card_messages")
    return loads.ingest(
        spark, dump_path, make_work_folder(spark, "card-ingest")
    ).accepted


def card_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cannot be parsed and return them with the rejection reason."""
    dump_path = table_path(data_dir, "card_messages")
    return loads.quarantine(
        spark, dump_path, make_work_folder(spark, "card-quarantine")
    )


def card_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into a stored copy of the ledger and return the result."""
    ledger = Ledger(spark, make_work_folder(spark, "card-ledger"))
    ledger.start_from(read_table(spark, data_dir, "card_ledger"))
    ledger.merge(read_table(spark, data_dir, "card_messages"))
    return ledger.read()


def card_ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 transaction history built from the ledger and messages."""
    history = LedgerHistory(spark, make_work_folder(spark, "card-history"))
    history.start_from(read_table(spark, data_dir, "card_ledger"))
    history.add(read_table(spark, data_dir, "card_messages"))
    return history.read()


def card_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts, account counts and amount statistics per card type."""
    return reports.summarize_by_card_type(read_table(spark, data_dir, "card_ledger"))


def card_top_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by spend for each month."""
    return reports.top_accounts_by_month(read_table(spark, data_dir, "card_ledger"))


def card_expired_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that used a card after its expiry."""
    return reports.find_expired_card_use(read_table(spark, data_dir, "card_ledger"))


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions over ten median absolute deviations above their account's median."""
    return reports.find_amount_outliers(read_table(spark, data_dir, "card_ledger"))


def card_clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per card type after sigma clipping at four standard deviations."""
    return reports.clipped_average(read_table(spark, data_dir, "card_ledger"))


def card_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with at least 0.5% of all transactions."""
    return reports.find_heavy_hitter_accounts(
        read_table(spark, data_dir, "card_ledger")
    )


def card_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and cumulative distinct accounts per month."""
    return reports.estimate_distinct_accounts(
        read_table(spark, data_dir, "card_ledger")
    )
