"""Test retail reports against hand-computed results on synthetic purchases."""

from datetime import date
from math import inf, nan

import pytest

PURCHASES = [
    ("C1", "31-Dec-22", 100.0),
    ("C1", "01-JAN-23", 100.5),
    ("C1", "01-JAN-23", 100.5),
    ("", "15-jan-23", -1.0),
    ("c1", "16-Jan-23", 0.0),
    ("C1", "01-Mar-23", 7.0),
    (None, "31-Dec-23", 13.0),
    ("C2", "29-Feb-23", 130.0),
    ("C2", " 01-Feb-23", 0.0),
    ("C3", "01-Feb-23", inf),
    ("C3", "01-Feb-23", nan),
    ("C3", "01-Feb-23", None),
]
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)
NEXT_DECEMBER = date(2023, 12, 1)


@pytest.fixture
def expect(given):
    return given(retail_transactions=PURCHASES)


def test_exactly_100_and_nan_are_not_high_values(expect):
    expect("retail_high_value", [PURCHASES[index] for index in (1, 2, 7, 9)])
    expect("retail_high_value_total", [(3, 331.0)])


def test_average_skips_non_finite_amounts(expect):
    expect("retail_average_amount", [(9, 3, 50.0)])


def test_monthly_median_averages_middle_values_for_even_counts(expect):
    expect(
        "retail_median_by_month",
        [
            (DECEMBER, 1, 100.0),
            (JANUARY, 4, 50.25),
            (MARCH, 1, 7.0),
            (NEXT_DECEMBER, 1, 13.0),
        ],
    )


def test_monthly_trend_lags_by_calendar_month_across_gaps(expect):
    expect(
        "retail_monthly_trend",
        [
            (DECEMBER, 100.0, None, None, 100.0),
            (JANUARY, 50.0, 100.0, None, 200.0),
            (MARCH, 7.0, None, None, 207.0),
            (NEXT_DECEMBER, 13.0, None, 100.0, 220.0),
        ],
    )


def test_purchase_with_invalid_date_counts_in_totals_but_not_date_range(expect):
    expect(
        "retail_customer_summary",
        [
            ("C1", 4, 308.0, 77.0, 201.0, date(2022, 12, 31), MARCH),
            ("", 1, -1.0, -1.0, 0.0, date(2023, 1, 15), date(2023, 1, 15)),
            ("c1", 1, 0.0, 0.0, 0.0, date(2023, 1, 16), date(2023, 1, 16)),
            ("C2", 2, 130.0, 65.0, 130.0, None, None),
        ],
    )


def test_cohort_retention_includes_empty_months_up_to_last_purchase(expect):
    expect(
        "retail_cohort_retention",
        [
            (DECEMBER, 0, 1, 1, 1.0, 100.0),
            (DECEMBER, 1, 1, 1, 1.0, 201.0),
            (DECEMBER, 2, 1, 0, 0.0, 0.0),
            (DECEMBER, 3, 1, 1, 1.0, 7.0),
            (JANUARY, 0, 2, 2, 1.0, -1.0),
            (JANUARY, 1, 2, 0, 0.0, 0.0),
            (JANUARY, 2, 2, 0, 0.0, 0.0),
        ],
    )
