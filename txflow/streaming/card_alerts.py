"""Alerts on high-value transactions that exceed their account's maximum ledger amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from txflow.functions.numbers import is_finite
from txflow.operators.joins import broadcast_if_small, fits_broadcast, lookup
from txflow.records import HIGH_VALUE_THRESHOLD
from txflow.records.cards import parse_transactions
from txflow.sources.topics import Topic
from txflow.storage.tables import AppendTable
from txflow.storage.workspace import cached, materialize
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query

ALERT_SCHEMA = "message_id bigint, txn_number string, account_number string, amount double, ledger_max double"


def start(
    spark: SparkSession,
    source: Topic,
    ledger: DataFrame,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> StreamingQuery:
    """Append amounts above both `threshold` and the account's ledger max to ``<output>/alerts``.

    An account missing from the ledger has no maximum, so any high value triggers an alert. The
    ledger is aggregated to one row per account once, at startup. If the result is too large to
    broadcast, each batch filters it to its own accounts at scan time before joining.
    """
    ledger_maxima = materialize(
        ledger.filter(is_finite("amount") & (col("account_number") != ""))
        .groupBy("account_number")
        .agg(F.max("amount").alias("ledger_max")),
        "ledger-maxima",
    )
    can_broadcast = fits_broadcast(ledger_maxima)
    alerts = _alerts_table(spark, output)
    exceeds_ledger_max = col("ledger_max").isNull() | (
        col("amount") > col("ledger_max")
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        if can_broadcast:
            joined = batch.join(broadcast(ledger_maxima), "account_number", "left")
            alerts.write(joined.filter(exceeds_ledger_max), batch_id)
            return
        with cached(batch), cached(
            _filter_to_batch_accounts(batch, ledger_maxima)
        ) as matched_maxima:
            alerts.write(
                lookup(batch, matched_maxima, "account_number").filter(
                    exceeds_ledger_max
                ),
                batch_id,
            )

    high_value_txns = (
        parse_transactions(source.stream(spark))
        .filter(is_finite("amount") & (col("amount") > threshold))
        .filter(col("account_number") != "")
        .select("message_id", "txn_number", "account_number", "amount")
    )
    return start_query(high_value_txns, write_alerts, output, schedule)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts written so far, one per message."""
    return _alerts_table(spark, output).read()


def _filter_to_batch_accounts(batch: DataFrame, ledger_maxima: DataFrame) -> DataFrame:
    accounts = broadcast_if_small(batch.select("account_number").distinct())
    return ledger_maxima.join(accounts, "account_number", "left_semi")


def _alerts_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/alerts", ALERT_SCHEMA)
