"""Test card reports and streams against hand-computed results. All card data is synthetic."""

from datetime import date, datetime, timedelta
from math import inf, nan

NOON = datetime(2024, 3, 1, 12)


def timestamp_at(minute):
    return NOON + timedelta(minutes=minute)


def make_messages(*values):
    return [(i, None, value, timestamp_at(i)) for i, value in enumerate(values)]


def test_card_types_are_not_normalized_and_100_is_not_high_value(given):
    rows = [
        ("JADE", 100.0, "a"),
        ("JADE", 101.0, "a"),
        ("JADE", -3.0, None),
        ("JADE", 2.0, ""),
    ]
    rows += [("JADE", nan, "b"), ("jade", 1.0, "a"), (None, 5.0, None), ("", inf, "a")]
    given(card_ledger=[(str(i), *row) for i, row in enumerate(rows)])(
        "card_type_summary",
        [
            ("JADE", 4, 2, 200.0, 50.0, 51.0, 1),
            ("jade", 1, 1, 1.0, 1.0, 1.0, 0),
            (None, 1, 0, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_top_accounts_tie_after_rounding_and_are_limited_to_ten(given):
    spends = [
        ("b", 4.0),
        ("b", 1.004),
        ("a", 5.0),
        ("", 99.0),
        *[(n, 1.0) for n in "cdefghijk"],
    ]
    rows = [
        (str(i), "", amount, account, None, NOON)
        for i, (account, amount) in enumerate(spends)
    ]
    rows += [
        ("late", "", -2.0, "z", None, timestamp_at(-721)),
        ("timeless", "", 99.0, "z", None, None),
    ]
    march = [("a", 1, 5.0), ("b", 2, 5.0), *[(name, 1, 1.0) for name in "cdefghij"]]
    given(card_ledger=rows)(
        "card_top_accounts_by_month",
        [(date(2024, 2, 1), 1, "z", 1, -2.0)]
        + [(date(2024, 3, 1), rank, *row) for rank, row in enumerate(march, 1)],
    )


def test_transaction_at_expiry_time_is_not_expired(given):
    txns = [
        (1.0, "a", NOON, NOON),
        (2.0, "a", NOON, timestamp_at(1)),
        (nan, "a", NOON, timestamp_at(9)),
    ]
    txns += [
        (8.0, "a", None, timestamp_at(1)),
        (1.0, "b", NOON, NOON),
        (1.0, "", NOON, timestamp_at(1)),
    ]
    given(card_ledger=[(str(i), "JADE", *txn) for i, txn in enumerate(txns)])(
        "card_expired_use", [("a", 4, 2, 2.0, timestamp_at(1), timestamp_at(9))]
    )


def test_dedup_compares_trimmed_fields_verbatim(given):
    values = ["1,G,12.5,a,e,t", " 1 ,G,12.5,a,e,t,,", "1,G,12.50,a,e,t", ",g,1,a,e,t"]
    given(card_messages=make_messages(*values, "1,G,x,a,e,t", None))(
        "card_dedup_stream", [(values[0], "1"), (values[2], "1"), (values[3], "")]
    )


def test_velocity_window_is_end_exclusive_and_counts_distinct_numbers(given):
    events = [(1, 0), (1, 1), (2, 5), (3, 9.5), (4, 10), ("", 6), (5, 15)]
    values = [
        f"{number},G,1,a,e,{timestamp_at(minute).isoformat()}"
        for number, minute in events
    ]
    expect = given(card_messages=make_messages(*values))
    expect("card_velocity_stream", [("a", NOON, 3), ("a", timestamp_at(5), 3)])


def test_alerts_require_amount_above_100_and_ledger_amount(given):
    amounts = [
        (200, "a"),
        (200.5, "a"),
        (200.5, "a"),
        (100, "A"),
        (101, "A"),
        ("Infinity", "A"),
    ]
    given(
        card_ledger=[("1", "G", 200.0, "a"), ("2", "G", inf, "a")],
        card_messages=make_messages(
            *[f"7,G,{amount},{account},e,t" for amount, account in amounts]
        ),
    )(
        "card_high_value_alert_stream",
        [
            (1, "7", "a", 200.5, 200.0),
            (2, "7", "a", 200.5, 200.0),
            (4, "7", "A", 101.0, None),
        ],
    )


def test_history_skips_unchanged_records_but_versions_reverted_values(given):
    values = ["1,G,NaN,a,e,t", "1,G,5,a,e,t", "1,G,5.0,a,e,t", "1,G,NaN,a,e,t"]
    given(
        card_ledger=[("1", "G", nan, "a"), ("2", None, None, None)],
        card_messages=[
            *make_messages(*values),
            (9, None, "1,G,6,a,e,t", timestamp_at(3)),
        ],
    )(
        "card_ledger_history",
        [
            ("1", 1, "G", nan, "a", None, None, None, None, timestamp_at(1)),
            ("1", 2, "G", 5.0, "a", None, None, 1, timestamp_at(1), timestamp_at(3)),
            ("1", 3, "G", nan, "a", None, None, 3, timestamp_at(3), timestamp_at(3)),
            ("1", 4, "G", 6.0, "a", None, None, 9, timestamp_at(3), None),
            ("2", 1, *[None] * 8),
        ],
    )
