"""Test taxi reports against hand-computed results on synthetic trips."""

from datetime import datetime, timedelta
from math import nan

from tests.made_up import make_trip_line
from txflow.plans.taxi.drift import FIELDS
from txflow.records.trips import TRIP_COLUMNS

# A Sunday hour in the daylight saving gap of the test session's time zone.
HOUR = datetime(2024, 3, 10, 2)


def at(minute):
    return HOUR + timedelta(minutes=minute)


def make_trips(columns, *rows):
    records = [dict(zip(columns.split(), row)) for row in rows]
    return [
        (trip_id, *map(row.get, TRIP_COLUMNS)) for trip_id, row in enumerate(records)
    ]


def test_top_routes_break_ties_by_zone_and_report_share_of_pickup_zone_trips(given):
    routes = [
        (1, 1, 4.0),
        (1, 1, -2.0),
        (1, 9, 1.0),
        (1, 3, nan),
        (1, 2, 7.0),
        (1, None, 1.0),
    ]
    given(taxi_trips=make_trips("pu_location_id do_location_id fare_amount", *routes))(
        "taxi_top_routes",
        [(1, 1, 1, 2, 0.4, 1.0), (1, 2, 2, 1, 0.2, 7.0), (1, 3, 3, 1, 0.2, None)],
    )


def test_trip_checks_at_boundary_values(given):
    trips = make_trips(
        "vendor_id pickup_time dropoff_time trip_distance fare_amount tip_amount total_amount",
        ("1", at(0), at(1), 0.1, 5.0, nan, 5.004),
        ("1", at(0), at(0), 0.0, 5.0, 1.0, 6.006),
        ("1", at(0), at(1), nan, -5.0, None, -5.0),
        *[(None,) * 7] * 2,
    )
    expect = given(taxi_trips=trips)
    expect("taxi_trip_checks", [("1", 3, 1, 2, 1, 1, 1), (None, 2, 2, 2, 0, 0, 1)])


def test_durations_use_wall_clock_time(given):
    trips = [
        (at(0), at(0.5), 4.0),
        (at(59), at(120), nan),
        (at(60), at(61)),
        (at(5), at(5)),
    ]
    given(taxi_trips=make_trips("pickup_time dropoff_time fare_amount", *trips))(
        "taxi_weekly_profile", [(7, 2, 2, 30.75, 4.0), (7, 3, 1, 1.0, None)]
    )


def test_trip_arriving_exactly_at_lateness_threshold_is_not_late(given):
    arrivals = {1: at(70), 2: at(71), 4: at(121), 8: at(60 + 1440)}
    lines = [
        (str(total), 1, make_trip_line(str(HOUR), total=total), t)
        for total, t in arrivals.items()
    ]
    given(taxi_lines=lines)(
        "taxi_late_arrivals",
        [
            (10, 4, 3, 0.75, 14.0),
            (60, 4, 2, 0.5, 12.0),
            (360, 4, 1, 0.25, 8.0),
            (1440, 4, 0, 0.0, 0.0),
            (10080, 4, 0, 0.0, 0.0),
        ],
    )


def test_back_to_back_trips_do_not_overlap(given):
    trips = [(10, 20), (20, 30), (25, 180), (40, 50), (5, 5), (0, 1441)]
    given(
        taxi_trips=make_trips(
            "pickup_time dropoff_time", *[map(at, trip) for trip in trips]
        )
    )(
        "taxi_fleet_load",
        [
            (HOUR, 4, 2, at(25), 65.0),
            (at(60), 1, 1, at(60), 60.0),
            (at(120), 1, 1, at(120), 60.0),
        ],
    )


def test_drift_peaks_just_below_an_ingested_value_and_is_null_without_values(given):
    baseline = make_trips(
        "total_amount extra", (1.0, -0.0), (2.0, nan), (3.0, None), (10.0, None)
    )
    lines = [
        ("a", i, make_trip_line(str(HOUR), total=t), HOUR)
        for i, t in enumerate([4, 10, "NaN"])
    ]
    expected = {"total_amount": (2, 4, 0.75), "extra": (3, 1, 0.0)}
    given(taxi_trips=baseline, taxi_lines=lines)(
        "taxi_feed_drift",
        [(HOUR.date(), name, *expected.get(name, (3, 0, None))) for name in FIELDS],
    )
