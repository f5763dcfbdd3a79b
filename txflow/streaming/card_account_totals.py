"""Running totals per account, where a correction replaces the original amount.

The job chains two stateful streaming aggregations. The first tracks the messages for each
transaction number and converts a batch into signed journal entries: +1 for a message that becomes
the current version, -1 to retract the one it supersedes. The second sums the entries per account.
A batch therefore only touches state for its own transactions and accounts, with no table reads.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    collect_list,
    current_timestamp,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txflow import settings
from txflow.functions.numbers import is_finite, sum_or_zero
from txflow.operators.joins import skew_safe_semi_join
from txflow.records.cards import parse_transactions
from txflow.sources.topics import Topic
from txflow.storage.keyed import KeyedTable
from txflow.storage.tables import AppendTable
from txflow.storage.workspace import cached
from txflow.streaming.combining import map_side_combine
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query

JOURNAL_SCHEMA = (
    "account_number string, arrived_at timestamp_ntz, message_id bigint, amount double, "
    "transactions bigint, batch_id bigint"
)
TOTALS_SCHEMA = "account_number string, transactions bigint, total_amount double, last_arrival timestamp_ntz"

# Spark rejects chained aggregations in update mode because the second would count every update
# emitted by the first. Here the first emits deltas, so summing all of them is correct.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
) -> StreamingQuery:
    """Upsert the accounts changed by each micro-batch into ``<output>/totals``.

    ``<output>/journal`` records when each message became current and when it was superseded.
    """
    messages = (
        parse_transactions(source.stream(spark))
        .filter(
            is_finite("amount")
            & (col("txn_number") != "")
            & (col("account_number") != "")
        )
        .select("txn_number", "arrived_at", "message_id", "account_number", "amount")
    )
    journal = AppendTable(spark, f"{output}/journal", JOURNAL_SCHEMA)
    write_batch = partial(_write_batch, journal, _totals_table(spark, output))
    with settings.applied(spark, _CHAINED_AGGREGATION_SETTINGS):
        return start_query(
            _aggregate_balances(_build_journal_entries(messages)),
            write_batch,
            output,
            schedule,
            "update",
        )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the count, sum and latest arrival of current messages per account that has any."""
    return _totals_table(spark, output).read()


def _build_journal_entries(messages: DataFrame) -> DataFrame:
    """Emit newly current messages with `sign` 1 and the messages they supersede with `sign` -1."""
    fields = messages.columns[1:]
    batch_time = current_timestamp()
    latest = map_side_combine(messages, fields, **dict.fromkeys(fields, "last"))
    timestamped = latest.withColumns(
        {"message": struct(*fields), "batch_time": batch_time}
    )
    history = collect_list(struct("message", "batch_time")).alias("seen")
    txn_histories = timestamped.groupBy("txn_number").agg(history)
    prior_versions = F.filter("seen", lambda version: version.batch_time != batch_time)
    return (
        txn_histories.select(
            array_max("seen.message"), array_max(prior_versions.message)
        )
        .toDF("current", "replaced")
        .filter("current IS DISTINCT FROM replaced")
        .selectExpr("stack(2, 1, current, -1, replaced) AS (sign, message)")
        .filter("message IS NOT NULL")
        .select("sign", "message.*")
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    """Sum the entries per `message` and per account; account-level rows have a null `message`.

    Amounts in the normal range are summed as decimals so that retractions leave no rounding error.
    """
    sign, amount = col("sign"), col("amount")
    in_decimal_range = (amount == 0) | F.abs(amount).between(1e-4, 1e10)
    message = explode(array(lit(None), struct("arrived_at", "message_id", "amount")))
    sums = (
        entries.withColumn("message", message)
        .groupBy("account_number", "message")
        .agg(
            F.sum(sign).alias("transactions"),
            sum_or_zero(
                when(in_decimal_range, sign * amount).cast("decimal(38, 16)")
            ).alias("ordinary"),
            sum_or_zero(when(~in_decimal_range, sign * amount)).alias("extreme"),
            sum_or_zero(when(~in_decimal_range, sign)).alias("extremes"),
            bool_or(~in_decimal_range & (sign < 0)).alias("extreme_replaced"),
            F.max(when(sign > 0, col("arrived_at"))).alias("last_arrival"),
            F.max(when(sign < 0, col("arrived_at"))).alias("last_replaced"),
        )
    )
    return sums.selectExpr(
        "account_number",
        "message.*",
        "transactions",
        "double(ordinary) + IF(extremes > 0, extreme, 0) AS total_amount",
        "last_arrival",
        "last_replaced <=> last_arrival OR extremes > 0 AND extreme_replaced AS doubtful",
    )


def _write_batch(
    journal: AppendTable, totals: KeyedTable, batch: DataFrame, batch_id: int
) -> None:
    """Write a batch, recomputing totals from the journal where incremental results are unreliable.

    This is rare. It affects accounts whose latest message has just moved to another account, and
    accounts that have had one extreme amount retracted while another is still current.
    """
    with cached(batch):
        messages = batch.filter("amount IS NOT NULL")
        accounts = batch.filter("amount IS NULL")
        journal.write(messages.withColumn("batch_id", lit(batch_id)), batch_id)
        upserts = accounts.filter("transactions > 0 AND NOT doubtful").select(
            *totals.columns
        )
        accounts_to_recompute = accounts.filter("transactions > 0 AND doubtful").select(
            "account_number"
        )
        if accounts_to_recompute.count():
            upserts = upserts.union(
                _recompute_totals(
                    skew_safe_semi_join(journal.read(), accounts_to_recompute)
                )
            )
        totals.write(upserts, batch_id, deleted=accounts.filter("transactions = 0"))


def _recompute_totals(journal: DataFrame) -> DataFrame:
    return (
        journal.groupBy("account_number", "arrived_at", "message_id", "amount")
        .agg(max_by("transactions", "batch_id").alias("in_force"))
        .filter("in_force > 0")
        .groupBy("account_number")
        .agg(F.sum("in_force"), expr("sum(in_force * amount)"), F.max("arrived_at"))
    )


def _totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/totals", TOTALS_SCHEMA, ["account_number"])
