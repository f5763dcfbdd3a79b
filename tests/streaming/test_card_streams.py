"""Card streaming jobs return the same results on synthetic data regardless of batching or crashes."""

import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests import made_up
from tests.support import assert_heavy_hitters, assert_matches_sql, assert_rows
from txflow.equivalent_sql import equivalent_sql
from txflow.plans.cards.queries import card_reject_quarantine
from txflow.sources.tables import read_table
from txflow.sources.topics import MESSAGE_SCHEMA, FolderTopic
from txflow.storage.tables import VersionedTable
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
    queries,
    sessions,
)
from txflow.streaming.runner import AVAILABLE_NOW, TriggerConfig, monitor_queries

NOON = datetime(2024, 3, 1, 12)


def timestamp_at(minute):
    return NOON + timedelta(minutes=minute)


def message(message_id, tx_number, amount, account="a", minute=0, arrival=None):
    value = f"{tx_number},JADE,{amount},{account},,{timestamp_at(minute).isoformat()}"
    return (
        message_id,
        account,
        value,
        timestamp_at(message_id if arrival is None else arrival),
    )


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def send(tmp_path):
    def write(rows):
        file_index = len(list(tmp_path.glob("topic/*")))
        made_up.write_table(tmp_path / "topic" / "_next", "card_messages", rows)
        (tmp_path / "topic" / "_next").rename(
            tmp_path / "topic" / f"{file_index}.parquet"
        )

    return write


@pytest.fixture
def run_in_three_parts(send, run_with_crashes):
    """Send three out-of-order batches, restarting for each and injecting crashes in the second."""

    def run(start, rows=made_up.generate_tables()["card_messages"]):
        send(rows[0::3])
        monitor_queries(start())
        send(rows[1::3])
        run_with_crashes(start)
        send(rows[2::3])
        monitor_queries(start())

    return run


@pytest.fixture
def step(spark, topic, output, send):
    """Send messages, run the job on all available input, and return its output."""

    def run(job, *rows):
        send(rows)
        monitor_queries(job.start(spark, topic, output, AVAILABLE_NOW))
        return job.read(spark, output)

    return run


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (card_account_totals, queries.card_account_totals_stream),
        (card_dedup, queries.card_dedup_stream),
        (card_hourly_totals, queries.card_hourly_totals_stream),
        (card_sessions, queries.card_sessions_stream),
        (card_velocity, queries.card_velocity_stream),
    ],
)
def test_matches_sql_after_restarts(
    spark, folder_of, topic, output, run_in_three_parts, job, query
):
    run_in_three_parts(partial(job.start, spark, topic, output, AVAILABLE_NOW))
    assert_matches_sql(
        job.read(spark, output), folder_of("hostile"), equivalent_sql(query)
    )


def test_alerts_are_emitted_exactly_once(
    spark, folder_of, topic, output, run_in_three_parts
):
    data_path = folder_of("hostile")
    ledger_df = read_table(spark, data_path, "card_ledger")
    run_in_three_parts(
        partial(card_alerts.start, spark, topic, ledger_df, output, AVAILABLE_NOW)
    )
    sql = equivalent_sql(queries.card_high_value_alert_stream)
    assert_matches_sql(card_alerts.read(spark, output), data_path, sql)


def test_enrich_routes_messages_exactly_once(
    spark, folder_of, topic, output, run_in_three_parts
):
    data_path = folder_of("hostile")
    sink = FolderTopic(f"{output}/enriched")
    start = partial(card_enrich.start, spark, topic, sink, output, "app", AVAILABLE_NOW)
    run_in_three_parts(start)

    forwarded_df = sink.read(spark).selectExpr(
        "message_id", "msg_key", "msg_value AS out_value"
    )
    assert_matches_sql(
        forwarded_df, data_path, equivalent_sql(queries.card_enrich_stream)
    )
    quarantined_df = card_enrich.read_quarantine(spark, output, "app")
    assert_matches_sql(
        quarantined_df, data_path, equivalent_sql(card_reject_quarantine)
    )


def test_running_stream_processes_new_messages_and_reports_metrics(
    spark, topic, output, send
):
    sink = FolderTopic(f"{output}/enriched")
    send([message(1, "t1", 38.36)])
    query = card_enrich.start(
        spark, topic, sink, output, schedule=TriggerConfig("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        send([message(2, "t2", "oops"), message(3, "t3", 20)])
        deadline = time.monotonic() + 60
        while sum(progress.numInputRows for progress in query.recentProgress) < 3:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline
    finally:
        query.stop()

    metrics = [
        p.observedMetrics["messages"] for p in query.recentProgress if p.numInputRows
    ]
    assert metrics == [(1, 0), (1, 1)]
    assert sorted(row.msg_value for row in sink.read(spark).collect()) == [
        "Transaction(t1,JADE,42.196000000000005,a,,2024-03-01T12:00:00)",
        "Transaction(t3,JADE,22.0,a,,2024-03-01T12:00:00)",
    ]


def test_reconcile_detects_missing_duplicate_and_unexpected_messages(spark):
    def make_messages_df(*ids):
        return spark.createDataFrame(
            [message(msg_id, "t", 2) for msg_id in ids], MESSAGE_SCHEMA
        )

    received_df = make_messages_df(1, 2, 1441, 1442)
    report_df = card_enrich.reconcile(
        received_df, make_messages_df(1, 1, 99), make_messages_df(2, 1441)
    )
    expected = [
        (timestamp_at(0).date(), 2, 2, 1, 4.0),
        (timestamp_at(1440).date(), 2, 0, 1, 0.0),
        (None, 0, 1, 0, 2.0),
    ]
    assert_rows(report_df, expected)


def test_correction_moves_amount_between_accounts(step):
    job = card_account_totals
    step(job, message(1, "t1", 5), message(2, "t2", 7), message(3, "t3", 1, "b"))
    totals_df = step(
        job, message(4, "t2", 8, "c"), message(5, "t3", 2, "c"), message(0, "t1", 99)
    )
    assert_rows(
        totals_df, [("a", 1, 5.0, timestamp_at(1)), ("c", 2, 10.0, timestamp_at(5))]
    )
    totals_df = step(job, message(6, "t3", 3, "b"))
    assert_rows(
        totals_df,
        [
            ("a", 1, 5.0, timestamp_at(1)),
            ("b", 1, 3.0, timestamp_at(6)),
            ("c", 1, 8.0, timestamp_at(4)),
        ],
    )


def test_correcting_extreme_amount_preserves_small_amount_precision(step):
    step(card_account_totals, message(1, "t1", 0.01), message(2, "t2", 1e30))
    assert_rows(
        step(card_account_totals, message(3, "t2", 0.02)),
        [("a", 2, 0.03, timestamp_at(3))],
    )


def test_correcting_extreme_amount_preserves_large_amount_precision(step):
    step(
        card_account_totals,
        message(1, "t1", 1e11),
        message(2, "t2", 1e40),
        message(3, "t3", 1),
    )
    totals_df = step(card_account_totals, message(4, "t2", 1), message(3, "t3", 1))
    assert totals_df.collect() == [("a", 3, 1e11 + 2, timestamp_at(4))]


def test_late_message_merges_two_sessions(step):
    initial_df = step(
        card_sessions, *[message(m, "t", 1, minute=m) for m in (10, 70, 101)]
    )
    assert initial_df.count() == 3
    merged_df = step(
        card_sessions, message(200, "t", 1, minute=40), message(201, "t", 1, minute=0)
    )
    assert_rows(
        merged_df,
        [
            ("a", timestamp_at(0), timestamp_at(70), 4, 4.0),
            ("a", timestamp_at(101), timestamp_at(101), 1, 1.0),
        ],
    )


def test_session_state_updates_are_bounded_for_many_accounts(
    spark, topic, output, send
):
    accounts = range(17_000)
    send([message(n, "t", n, f"a{n}") for n in accounts])
    monitor_queries(query := card_sessions.start(spark, topic, output, AVAILABLE_NOW))

    assert query.lastProgress.stateOperators[0].numRowsUpdated <= 16_384
    expected = [(f"a{n}", NOON, NOON, 1, float(n)) for n in accounts]
    assert_rows(card_sessions.read(spark, output), expected)


def test_accounts_in_same_shard_have_separate_sessions(
    spark, output, step, monkeypatch
):
    def make_messages(*accounts_and_minutes):
        return [message(m, "t", 1, account, m) for account, m in accounts_and_minutes]

    monkeypatch.setattr(sessions, "_SHARDS", 1)
    step(
        card_sessions,
        *make_messages(("a", 10), ("a", 70), ("ä😀", 20), ("ä😀", 80), ("A", 41)),
    )
    result_df = step(
        card_sessions, *make_messages(("b", 50), ("a", 40), ("ä😀", 79), ("ä😀", 20))
    )

    expected_upserts = [
        ("a", timestamp_at(10), timestamp_at(70), 3, 3.0),
        ("ä😀", timestamp_at(20), timestamp_at(20), 2, 2.0),
        ("ä😀", timestamp_at(79), timestamp_at(80), 2, 2.0),
        ("b", timestamp_at(50), timestamp_at(50), 1, 1.0),
    ]
    assert_rows(
        result_df,
        [*expected_upserts, ("A", timestamp_at(41), timestamp_at(41), 1, 1.0)],
    )
    written_df = spark.read.parquet(f"{output}/sessions/v0000000001")
    assert_rows(
        written_df.filter("NOT _deleted").select(*result_df.columns), expected_upserts
    )
    deleted_df = written_df.filter("_deleted").select("account_number", "session_start")
    assert_rows(deleted_df, [("a", timestamp_at(70)), ("ä😀", timestamp_at(80))])


def test_shared_shards_survive_restarts(
    spark, folder_of, topic, output, run_in_three_parts, monkeypatch
):
    monkeypatch.setattr(sessions, "_SHARDS", 3)
    run_in_three_parts(
        partial(card_sessions.start, spark, topic, output, AVAILABLE_NOW)
    )
    sql = equivalent_sql(queries.card_sessions_stream)
    assert_matches_sql(card_sessions.read(spark, output), folder_of("hostile"), sql)


@pytest.mark.parametrize(
    "job", [card_account_totals, card_sessions, card_hourly_totals]
)
def test_all_invalid_batch_leaves_output_unchanged(step, job):
    before = step(job, message(1, "t1", 5)).collect()
    assert_rows(step(job, message(2, "t2", "oops")), before)


@pytest.mark.parametrize(
    ("job", "state_rows"),
    [
        (card_account_totals, [4, 3]),
        (card_dedup, [3]),
        (card_hourly_totals, []),
        (card_ledger, []),
        (card_sessions, [1]),
        (card_velocity, [2, 6]),
    ],
)
def test_subsequent_batch_is_not_recomputed(
    spark, topic, output, send, step, job, state_rows
):
    step(job, message(1, "t1", 5))
    send([message(msg_id, f"t{msg_id}", 5) for msg_id in (2, 3, 4)])
    query = job.start(spark, topic, output, AVAILABLE_NOW)
    monitor_queries(query)

    assert query.lastProgress.numInputRows == 3
    assert [
        state.numRowsUpdated for state in query.lastProgress.stateOperators
    ] == state_rows


@pytest.mark.parametrize(
    "job", [card_account_totals, card_ledger, card_sessions, card_velocity]
)
def test_late_correction_state_reads_do_not_grow_with_history(
    spark, topic, output, send, step, monkeypatch, job
):
    def count_state_reads(first_id, corrected_id):
        send(
            [
                message(first_id, f"t{corrected_id}", 9),
                message(first_id + 1, f"new{first_id}", 1),
            ]
        )
        with monkeypatch.context() as patch:
            patch.delattr(VersionedTable, "_scan_patterns")
            monitor_queries(query := job.start(spark, topic, output, AVAILABLE_NOW))
        states = query.lastProgress.stateOperators
        return [state.customMetrics["rocksdbGetCount"] for state in states]

    history = [
        message(n, f"t{n}", 5, "a" if n < 2 else f"a{n // 5}", n) for n in range(2000)
    ]
    step(job, *history[:200])
    baseline_reads = count_state_reads(5000, corrected_id=0)
    step(job, *history[200:])
    assert count_state_reads(6000, corrected_id=1) == baseline_reads


def test_messages_after_grace_period_go_to_side_output(spark, output, step):
    late_message = message(2, "t2", 7, minute=59, arrival=70.001)
    totals_df = step(card_hourly_totals, message(1, "t1", 5, arrival=70), late_message)
    assert_rows(totals_df, [(NOON, "JADE", 1, 5.0, 1)])
    assert_rows(card_hourly_totals.read_late(spark, output), [late_message])


def test_hot_key_error_bounds_hold_across_restarts(
    spark, topic, output, run_in_three_parts
):
    rng = made_up.RowGenerator(6)
    keys = [
        rng.mostly(str(int(10 ** rng.uniform(0, 7))), [None, ""]) for _ in range(60_000)
    ]
    rows = [
        (msg_id, key, None, timestamp_at(msg_id // 40))
        for msg_id, key in enumerate(keys)
    ]
    run_in_three_parts(
        partial(card_hot_keys.start, spark, topic, output, AVAILABLE_NOW), rows
    )

    hot_keys = card_hot_keys.read(spark, output).collect()
    for day in (timestamp_at(0).date(), timestamp_at(1440).date()):
        exact_counts = Counter(
            row[1] for row in rows if row[1] is not None and row[3].date() == day
        )
        assert_heavy_hitters(
            [row[1:] for row in hot_keys if row[0] == day], exact_counts, 0.01, 0.002
        )
