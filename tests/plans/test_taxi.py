"""Tests for taxi jobs on synthetic trip files and approximate queries on stored trips."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.made_up import make_trip_line
from tests.support import (
    assert_rows,
    assert_sketch_estimates,
    power_iteration,
    run_sql,
    write_files,
)
from txflow.plans.taxi import loads, queries
from txflow.plans.taxi.backfill import backfill_hourly
from txflow.plans.taxi.reports import fare_quantiles
from txflow.plans.taxi.route_sketches import RouteSketches, routes_by_month
from txflow.plans.taxi.store import TripStore

TABLES = ["sf0.1", "odd", "hostile"]
PICKUP = "2024-03-10 02:15:00"


@pytest.fixture
def feed(tmp_path):
    lines = [
        " VendorID ,pickup",
        make_trip_line(PICKUP, zone="+007", total="0x1p3") + ",ignored",
        make_trip_line(PICKUP, total="NaN"),
        make_trip_line("2024-02-30 00:00:00", total="x"),
        make_trip_line(PICKUP, zone="2147483648", total="x"),
        make_trip_line(PICKUP, total="nan"),
        make_trip_line(PICKUP)[:-1],
    ]
    return write_files(tmp_path / "feed", {"trips.csv": "\n".join(lines)})


def test_ingest_reports_first_invalid_field_and_is_idempotent(spark, feed, tmp_path):
    for _ in range(2):
        result = loads.ingest(spark, feed, f"{tmp_path}/out")
        trips = [
            (datetime.fromisoformat(PICKUP), 7, total) for total in (8.0, math.nan)
        ]
        assert_rows(
            result.accepted.select("pickup_time", "pu_location_id", "total_amount"),
            trips,
        )
        assert_rows(
            result.quarantine.select("line_no", "reason", "bad_field"),
            [
                (1, "header", None),
                (4, "bad_time", 1),
                (5, "bad_integer", 5),
                (6, "bad_number", 16),
                (7, "field_count", None),
            ],
        )


def test_batch_totals_count_excluded_lines_by_reason(spark, feed, tmp_path):
    result = loads.write_batch_totals(spark, feed, f"{tmp_path}/out")
    assert_rows(result.totals, [(7, 1, 1, 8.0, 5.5)])
    reasons = [
        "header",
        "not_finite",
        "bad_time",
        "bad_integer",
        "bad_number",
        "field_count",
    ]
    assert_rows(result.left_out, [(reason, 1) for reason in reasons])


@pytest.mark.parametrize("stored_id", [-5, 12, 2**63 - 2])
def test_merge_assigns_unique_ids_and_skips_duplicates(
    spark, feed, tmp_path, stored_id
):
    existing_df = loads.ingest(spark, feed, f"{tmp_path}/known").accepted.filter(
        "total_amount = 8"
    )
    store = TripStore(spark, f"{tmp_path}/store")
    store.start_from(existing_df.withColumn("trip_id", lit(stored_id)))
    files = {
        "b.csv": "\n".join(
            [make_trip_line(PICKUP, 8, 99), make_trip_line(PICKUP, 9, 4)]
        ),
        "a.csv": "\n".join(
            [make_trip_line(PICKUP, 7, 99), make_trip_line(PICKUP, 8, 2)]
        ),
    }
    landing_dir = write_files(tmp_path / "landed", files)

    assert_rows(store.merge(landing_dir), [(date(2024, 3, 10), 1, 2, 2, 14.0)])
    assert_rows(store.merge(landing_dir), [(date(2024, 3, 10), 3, 0, 4, 14.0)])
    assert store.table.read().select("trip_id").dropna().distinct().count() == 3

    write_files(tmp_path / "landed", {"c.csv": make_trip_line(PICKUP, 10, 16)})
    assert_rows(store.merge(landing_dir), [(date(2024, 3, 10), 3, 1, 4, 30.0)])
    assert store.table.read().select("trip_id").dropna().distinct().count() == 4


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    def make_trips(*rows):
        records = [
            (datetime(2024, 3, day, 23, 59), zone, total) for day, zone, total in rows
        ]
        schema = "pickup_time timestamp_ntz, pu_location_id int, total_amount double"
        return spark.createDataFrame(records, schema)

    backfill_hourly(
        make_trips((1, 7, 1.0), (2, None, 2.0), (3, 7, 3.0), (4, 7, 4.0)), str(tmp_path)
    )
    revised_df = make_trips((1, 7, 10.0), (2, None, 20.0), (2, 8, 21.0))
    hourly_df = backfill_hourly(
        revised_df, str(tmp_path), date(2024, 3, 2), date(2024, 3, 3)
    )
    assert_rows(
        hourly_df.select(F.day("hour_start"), "pu_location_id", "revenue"),
        [(1, 7, 1.0), (2, None, 20.0), (2, 8, 21.0), (4, 7, 4.0)],
    )


def test_rebuilding_daily_sketch_overwrites_only_that_day(spark, tmp_path):
    def make_trips(*rows):
        schema = "pickup_time timestamp_ntz, pu_location_id int, do_location_id int"
        return spark.createDataFrame(
            [(datetime(2024, 3, day), 7, dst) for day, dst in rows], schema
        )

    sketches = RouteSketches(spark, str(tmp_path))
    initial_df = make_trips((1, 8), (2, 8), (2, 9), (3, 8))
    sketches.write_days(initial_df)
    sketches.write_days(
        make_trips((1, 9), (2, 8), (2, 8)), date(2024, 3, 2), date(2024, 3, 2)
    )

    march = date(2024, 3, 1)
    estimates = sketches.estimate_months(routes_by_month(initial_df))
    assert_rows(estimates, [(march, 7, 8, 4, 4), (march, 7, 9, 0, 4)])
    with pytest.raises(ValueError, match="another max_error"):
        RouteSketches(spark, str(tmp_path), max_error=0.1)


@pytest.mark.parametrize("tables", TABLES)
def test_route_estimates_from_merged_daily_sketches(spark, folder_of, tables):
    routes_sql = """
        SELECT date_trunc('month', pickup_time)::DATE AS month, pu_location_id, do_location_id,
            count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM taxi_trips
        WHERE pickup_time IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
    """
    expected = run_sql(folder_of(tables), routes_sql).fetchall()
    rows = sorted(queries.taxi_route_sketch_merge(spark, folder_of(tables)).collect())
    assert [(*row[:3], row[4]) for row in rows] == [
        (*row[:3], row[4]) for row in expected
    ]
    assert_sketch_estimates(
        [(row[3], *exact[3:]) for row, exact in zip(rows, expected)], 0.001
    )


@pytest.mark.parametrize("tables", TABLES)
def test_fare_quantiles_are_within_rank_error_bound(spark, folder_of, tables):
    fares_sql = """
        SELECT pu_location_id, list(fare_amount ORDER BY fare_amount) FROM taxi_trips
        WHERE pu_location_id IS NOT NULL AND isfinite(fare_amount) GROUP BY 1
    """
    fares = dict(run_sql(folder_of(tables), fares_sql).fetchall())
    rows = queries.taxi_fare_quantiles(spark, folder_of(tables)).collect()
    assert_rows([row[:2] for row in rows], [(zone, len(fares[zone])) for zone in fares])
    for zone, trip_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.002) * trip_count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * trip_count + 1), trip_count)
            assert fares[zone][min_rank - 1] <= estimate <= fares[zone][max_rank - 1]


def test_fare_quantiles_stay_accurate_when_zone_exceeds_sketch_capacity(spark):
    ids = spark.range(1_000_000, numPartitions=300)
    trips = ids.selectExpr(
        "7 AS pu_location_id", "double(id * 7919 % 1000000) AS fare_amount"
    )
    zone, count, *estimates = fare_quantiles(trips).first()
    assert (zone, count) == (7, 1_000_000)
    assert estimates == pytest.approx([500_000, 900_000, 990_000], abs=2000)


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "hostile"])
def test_zone_pagerank_matches_power_iteration(spark, folder_of, tables):
    routes_sql = """
        SELECT pu_location_id, do_location_id, count(*) FROM taxi_trips
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2
    """
    edges = run_sql(folder_of(tables), routes_sql).fetchall()
    expected = [
        (zone, sum(trip_count for _, dst, trip_count in edges if dst == zone), score)
        for zone, score in power_iteration(edges, 0.85).items()
    ]
    assert_rows(queries.taxi_zone_rank(spark, folder_of(tables)), expected)
