"""Test card ingestion, ledger storage and approximate aggregates. All card data is synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_heavy_hitters,
    assert_matches_sql,
    assert_rows,
    write_files,
)
from txflow.equivalent_sql import equivalent_sql
from txflow.plans.cards import loads, queries, reports
from txflow.plans.cards.history import LedgerHistory
from txflow.plans.cards.ledger import Ledger
from txflow.sources.tables import read_table
from txflow.sources.topics import MESSAGE_SCHEMA


def test_ingest_accepts_valid_transactions_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = ["1, G ,1.5,x,e,t,,", "2,G,1e1,x,e, ", "3,G,1.5,x,e,", "4,G,abc,x,e,t", ""]
    input_path = write_files(tmp_path / "dump", {"cards.txt": "\n".join(lines) + "\n"})
    result = loads.ingest(spark, input_path, f"{tmp_path}/out")

    expected_rows = [("1", "G", 1.5, "x", "e", "t"), ("2", "G", 10.0, "x", "e", "")]
    assert_rows(result.accepted.drop("message_id"), expected_rows)
    expected_reasons = ["field_count", "bad_amount", "field_count"]
    assert_rows(
        result.quarantine.select("msg_value", "reason"),
        zip(lines[2:], expected_reasons),
    )


def test_ledger_upsert_is_idempotent_and_order_independent(spark, folder_of, tmp_path):
    folder = folder_of("hostile")
    messages_df = read_table(spark, folder, "card_messages")
    ledger = Ledger(spark, str(tmp_path))
    later_df = messages_df.filter("message_id >= 2000")
    earlier_df = messages_df.filter("message_id < 3000")
    for batch_df in (later_df, earlier_df, messages_df):
        ledger.start_from(read_table(spark, folder, "card_ledger"))
        ledger.merge(batch_df)

    assert_matches_sql(
        ledger.read(), folder, equivalent_sql(queries.card_ledger_upsert)
    )
    for table in (ledger.rows, ledger.quarantine):
        assert table.read_version(table.versions()[-1]).isEmpty()


def test_history_is_order_independent_and_supports_point_in_time_reads(
    spark, folder_of, tmp_path
):
    folder = folder_of("hostile")
    initial_df = read_table(spark, folder, "card_ledger")
    messages_df = read_table(spark, folder, "card_messages")
    history = LedgerHistory(spark, f"{tmp_path}/history")
    for predicate in ("message_id >= 2000", "message_id < 3000", "true"):
        history.start_from(initial_df)
        history.add(messages_df.filter(predicate))
    assert_matches_sql(
        history.read(), folder, equivalent_sql(queries.card_ledger_history)
    )
    assert history.versions.read_version(3).isEmpty()

    as_of_time = datetime(2024, 3, 10, 2, 30)
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    ledger.start_from(initial_df)
    ledger.merge(messages_df.filter(f"arrived_at <= TIMESTAMP_NTZ '{as_of_time}'"))
    assert_rows(
        history.as_of(as_of_time), ledger.read().select(*initial_df.columns).collect()
    )


def test_ledger_quarantines_messages_without_txn_number(spark, tmp_path):
    values = [" ,G,1,x,e,t", None, "7,G,1,x,e,t"]
    rows = [
        (message_id, "x", value, datetime(2024, 3, 1))
        for message_id, value in enumerate(values)
    ]
    ledger = Ledger(spark, str(tmp_path))
    ledger.merge(spark.createDataFrame(rows, MESSAGE_SCHEMA))

    assert_rows(ledger.read(), [("7", "G", 1.0, "x", None, None, 2)])
    expected_rejects = [
        (0, "x", values[0], "no_txn_number"),
        (1, "x", None, "null_value"),
    ]
    assert_rows(ledger.quarantine.read(), expected_rejects)


@pytest.mark.parametrize("tables", ["sf0.1", "odd", "hostile"])
def test_heavy_hitter_accounts(spark, folder_of, tables):
    ledger_rows = (
        read_table(spark, folder_of(tables), "card_ledger")
        .select("account_number")
        .collect()
    )
    exact_counts = Counter(account for (account,) in ledger_rows if account)
    heavy_hitters = queries.card_heavy_accounts(spark, folder_of(tables)).collect()
    assert_heavy_hitters(heavy_hitters, exact_counts, min_share=0.005, max_error=0.001)


@pytest.mark.parametrize("tables", ["sf0.1", "odd", "hostile"])
def test_distinct_accounts(spark, folder_of, tables):
    transactions = [
        (row.transaction_time.date().replace(day=1), row.account_number)
        for row in read_table(spark, folder_of(tables), "card_ledger").collect()
        if row.transaction_time and row.account_number
    ]
    rows = queries.card_distinct_accounts(spark, folder_of(tables)).collect()
    assert_rows(
        [row[:2] for row in rows], Counter(month for month, _ in transactions).items()
    )
    for month_start, _, monthly_estimate, cumulative_estimate in rows:
        monthly_accounts = {
            account for month, account in transactions if month == month_start
        }
        cumulative_accounts = {
            account for month, account in transactions if month <= month_start
        }
        assert (monthly_estimate, cumulative_estimate) == pytest.approx(
            (len(monthly_accounts), len(cumulative_accounts)), rel=0.05, abs=2
        )


def test_flags_amounts_beyond_tolerance_when_mad_is_zero(spark):
    amounts = {"steady": [10.0] * 5 + [10.0005, 10.01], "new": [1.0, 1.0, 1.0, 900.0]}
    rows = [
        (account, amount) for account, values in amounts.items() for amount in values
    ]
    ledger_df = spark.createDataFrame(rows, "account_number string, amount double")
    outliers_df = reports.find_amount_outliers(
        ledger_df.withColumn("txn_number", lit("t"))
    )
    assert_rows(outliers_df, [("t", "steady", 10.01, 10.0, 0.0)])
