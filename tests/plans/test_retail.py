"""Tests for the retail CSV jobs and customer segmentation, using synthetic data."""

from datetime import date

import numpy as np
import pytest

from tests.support import assert_rows, run_sql, write_files
from txflow.equivalent_sql import with_record_views
from txflow.plans.retail import loads, queries, reports
from txflow.plans.retail.refresh import MonthlySummary
from txflow.records.retail import HEADER

FILES = {
    "good.csv": f"{HEADER}\nC1,15-Jan-14,98\n C2 ,30-Mar-13, 1.5e2 ,extra\nC3,05-Mar-13,100,,\n",
    "dirty.csv": f"{HEADER}\nC4,11-Feb-13,35\nC5,26-Feb-13,61z\nC630-Jan-1589\nC7,2013,120\n",
    "headless.csv": "C8,01-Jan-14,1\nC8,02-JAN-14,2\n",
}


@pytest.fixture
def feed(tmp_path):
    return write_files(tmp_path / "feed", FILES)


def test_strict_load_rejects_entire_file_on_invalid_line(spark, feed, tmp_path):
    result = loads.strict_load(spark, feed, f"{tmp_path}/out")
    assert_rows(
        result.refused_files, [("dirty.csv", 3, "C5,26-Feb-13,61z", "bad_amount")]
    )
    assert_rows(
        result.accepted,
        [
            ("good.csv", "C1", "15-Jan-14", 98.0),
            ("good.csv", " C2 ", "30-Mar-13", 150.0),
            ("good.csv", "C3", "05-Mar-13", 100.0),
            ("headless.csv", "C8", "02-JAN-14", 2.0),
        ],
    )


def test_clean_load_quarantines_invalid_lines_and_is_idempotent(spark, feed, tmp_path):
    for _ in range(2):
        result = loads.clean_load(spark, feed, f"{tmp_path}/out")
        assert_rows(
            result.accepted.drop("file_name"),
            [
                ("C1", date(2014, 1, 15), 98.0),
                ("C3", date(2013, 3, 5), 100.0),
                ("C4", date(2013, 2, 11), 35.0),
                ("C8", date(2014, 1, 1), 1.0),
                ("C8", date(2014, 1, 2), 2.0),
            ],
        )
        assert_rows(
            result.quarantine.drop("line_text"),
            [
                ("good.csv", 3, "bad_amount"),
                ("dirty.csv", 3, "bad_amount"),
                ("dirty.csv", 4, "field_count"),
                ("dirty.csv", 5, "bad_date"),
            ],
        )


def test_monthly_report_writes_averages_high_values_and_rejects(spark, feed, tmp_path):
    report = loads.write_monthly_report(spark, feed, f"{tmp_path}/out")
    assert_rows(
        report.averages,
        [
            ("Jan", "14", 1, 98.0, 0),
            ("JAN", "14", 1, 2.0, 0),
            ("Feb", "13", 1, 35.0, 0),
            ("Mar", "13", 2, 125.0, 1),
        ],
    )
    assert_rows(report.high_value, [("good.csv", " C2 ", "30-Mar-13", 150.0)])
    assert_rows(
        report.quarantine.select("line_no", "reason"),
        [(3, "bad_amount"), (4, "field_count"), (5, "bad_date")],
    )


def test_reports_read_clean_load_output_without_duplicates_after_rerun(
    spark, feed, tmp_path
):
    write_files(tmp_path / "feed", {"more.csv": "C4,09-mar-13,130"})
    loads.clean_load(spark, feed, f"{tmp_path}/out")
    result = loads.load_and_report(spark, feed, f"{tmp_path}/out")
    purchases = loads.read_purchases(spark, f"{tmp_path}/out")

    february = date(2013, 2, 1)
    march = date(2013, 3, 1)
    january = date(2014, 1, 1)
    expected_months = [
        (february, 1, 35.0, 35.0, 0.0, None, 1),
        (march, 2, 115.0, 115.0, 130.0, 35.0, 1),
        (january, 3, 101 / 3, 2.0, 0.0, None, 2),
    ]
    assert purchases.columns == [
        "file_name",
        "customer_id",
        "trans_date",
        "tran_amount",
    ]
    assert_rows(result.months, expected_months)
    assert_rows(
        reports.median_by_month(purchases),
        [(*row[:2], row[3]) for row in expected_months],
    )
    assert_rows(
        reports.monthly_trend(purchases).select("month_start", "year_to_date_total"),
        [(february, 35.0), (march, 265.0), (january, 101.0)],
    )
    assert_rows(
        reports.average_by_month_text(purchases).select(
            "month_text", "year_text", "purchases"
        ),
        [("Feb", "13", 1), ("Mar", "13", 2), ("Jan", "14", 3)],
    )
    assert_rows(
        result.customers.filter("customer_id = 'C4'"),
        [("C4", 2, 165.0, 82.5, 130.0, date(2013, 2, 11), date(2013, 3, 9))],
    )


def test_refresh_reports_skipped_files_and_rejects_late_initial_load(
    spark, feed, tmp_path
):
    summary = MonthlySummary(spark, f"{tmp_path}/out")
    assert_rows(summary.add_files(feed), [])
    other_feed = write_files(
        tmp_path / "other", {"good.csv": "C9,01-Jan-20,1", "new.csv": ""}
    )
    assert_rows(summary.add_files(other_feed), [("good.csv",)])
    with pytest.raises(FileExistsError):
        summary.start_from(
            loads.clean_load(spark, other_feed, f"{tmp_path}/base").accepted
        )


def test_refresh_ingests_each_file_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    initial_df = spark.createDataFrame(
        [(None, "02-Jan-14", 10.0)],
        "customer_id string, trans_date string, tran_amount double",
    )
    summary = MonthlySummary(spark, f"{tmp_path}/out")
    summary.start_from(initial_df)
    feed = write_files(tmp_path / "feed", {"1.csv": "C1,15-Jan-14,20", "2.csv": HEADER})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(summary.months, "write", interrupt)
        summary.add_files(feed)
    assert_rows(summary.read(), [(date(2014, 1, 1), 1, 0, 10.0, 10.0)])

    write_files(tmp_path / "feed", {"3.csv": "C1,16-Jan-14,60\nC1,01-Feb-14,5"})
    for _ in range(2):
        summary.start_from(initial_df)
        summary.add_files(feed)
        assert_rows(
            summary.read(),
            [(date(2014, 1, 1), 3, 2, 90.0, 30.0), (date(2014, 2, 1), 1, 1, 5.0, 5.0)],
        )


def interrupt(*_):
    raise InterruptedError


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd", "hostile"])
def test_customer_segments_form_compact_clusters(spark, folder_of, tables):
    rows = queries.retail_customer_segments(spark, folder_of(tables)).collect()
    customers_sql = """
        SELECT customer_id, count(*), avg(tran_amount), max(day) FROM priced_purchases
        WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
    """
    expected = run_sql(folder_of(tables), with_record_views(customers_sql)).fetchall()
    assert_rows([row[:4] for row in rows], expected)

    points = np.array(
        [(np.log(r.purchases), r.avg_amount, r.last_date.toordinal()) for r in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[range(len(rows)), segments].sum() <= 0.65 * (points**2).sum()
    )
