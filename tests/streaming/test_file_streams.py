"""Tests for streaming jobs that read from a landing directory, using synthetic text files."""

import os
import random
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest

from tests.made_up import make_trip_line
from tests.support import assert_rows, assert_sketch_estimates, write_files
from txflow.operators.count_min import CountMin
from txflow.sources.lines import LandingFolder
from txflow.storage.tables import read_output
from txflow.streaming import (
    taxi_busy_zones,
    taxi_closed_hours,
    taxi_hourly_totals,
    word_counts,
)
from txflow.streaming.runner import AVAILABLE_NOW, monitor_queries


def trip(pickup_time, total):
    return make_trip_line(f"2024-03-10 {pickup_time}:00", total=total)


def timestamp_at_hour(hour):
    return datetime(2024, 3, 10, hour)


@pytest.fixture
def source(tmp_path):
    return LandingFolder(f"{tmp_path}/landing")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def land(tmp_path):
    def write(*lines):
        file_name = f"{len(list(tmp_path.glob('landing/*')))}.csv"
        write_files(tmp_path / "landing", {file_name: "\n".join(lines)})
        return tmp_path / "landing" / file_name

    return write


def test_late_trips_update_hourly_totals(spark, source, output, land, run_with_crashes):
    start = partial(taxi_hourly_totals.start, spark, source, output, AVAILABLE_NOW)
    land("VendorID", trip("02:00", 1), trip("09:59", 2), "broken", trip("09:00", "NaN"))
    monitor_queries(start())
    assert_rows(
        taxi_hourly_totals.read(spark, output),
        [(timestamp_at_hour(2), 1, 1.0), (timestamp_at_hour(9), 1, 2.0)],
    )

    os.utime(land(trip("02:59", 4)), (1e9, 1e9))
    run_with_crashes(start)
    assert_rows(
        taxi_hourly_totals.read(spark, output),
        [(timestamp_at_hour(2), 2, 5.0), (timestamp_at_hour(9), 1, 2.0)],
    )


def test_closed_hours_are_emitted_once_and_late_trips_are_counted(
    spark, source, output, land, run_with_crashes
):
    start = partial(taxi_closed_hours.start, spark, source, output, AVAILABLE_NOW)
    land(
        trip("01:30", 1),
        trip("02:10", 2),
        trip("03:09", 4),
        make_trip_line("2999-01-01 00:00:00"),
    )
    monitor_queries(start())
    land(
        trip("01:31", 8),
        trip("01:32", 8),
        trip("00:05", 8),
        trip("02:59", 16),
        trip("03:11", 32),
    )
    run_with_crashes(start)
    land(trip("02:00", 64))
    monitor_queries(start())

    assert_rows(
        taxi_closed_hours.read(spark, output),
        [
            (timestamp_at_hour(0), True, 0, 0.0, 1, 0, 0),
            (timestamp_at_hour(1), True, 1, 1.0, 2, 0, 0),
            (timestamp_at_hour(2), True, 2, 18.0, 1, 0, 0),
            (timestamp_at_hour(3), False, 0, 0.0, 0, 2, 0),
            (datetime(2999, 1, 1), False, 0, 0.0, 0, 0, 1),
        ],
    )
    assert read_output(spark, output, "open").count() == 1


@pytest.mark.parametrize(
    ("files_per_batch", "restarts"), [(1, False), (3, False), (9, True)]
)
def test_closed_hours_do_not_depend_on_batching_or_restarts(
    spark, tmp_path, output, land, files_per_batch, restarts
):
    source = LandingFolder(f"{tmp_path}/landing", files_per_batch)
    files = [
        ["01:30", "05:30"],
        ["03:15", "01:40"],
        ["06:09"],
        ["05:00", "06:10"],
        ["05:59"],
    ]
    for file_number, pickup_times in enumerate(files, 1):
        os.utime(
            land(*[trip(time, 1) for time in pickup_times]), (1.8e9 + file_number,) * 2
        )
        if restarts or file_number == len(files):
            monitor_queries(
                taxi_closed_hours.start(spark, source, output, AVAILABLE_NOW)
            )

    assert_rows(
        taxi_closed_hours.read(spark, output),
        [
            (timestamp_at_hour(1), True, 1, 1.0, 1, 0, 0),
            (timestamp_at_hour(3), True, 0, 0.0, 1, 0, 0),
            (timestamp_at_hour(5), True, 2, 2.0, 1, 0, 0),
            (timestamp_at_hour(6), False, 0, 0.0, 0, 2, 0),
        ],
    )


def test_files_with_same_mtime_share_watermark_across_batches(
    spark, tmp_path, output, land
):
    files = [
        (1, ["no trip"]),
        (1, [trip("01:30", 1), trip("05:30", 1)]),
        (1, [trip("01:40", 1), trip("05:40", 1)]),
        (1, [trip("01:50", 1), trip("05:50", 1)]),
        (2, [trip("01:55", 1), trip("07:00", 1)]),
        (2, ["no trip"]),
    ]
    for mtime_offset, lines in files:
        os.utime(land(*lines), (1.8e9 + mtime_offset,) * 2)
    source = LandingFolder(f"{tmp_path}/landing", 2)
    monitor_queries(taxi_closed_hours.start(spark, source, output, AVAILABLE_NOW))

    assert_rows(
        taxi_closed_hours.read(spark, output),
        [
            (timestamp_at_hour(1), True, 3, 3.0, 1, 0, 0),
            (timestamp_at_hour(5), True, 3, 3.0, 0, 0, 0),
            (timestamp_at_hour(7), False, 0, 0.0, 0, 1, 0),
        ],
    )


def test_busy_zones_with_more_zones_than_counters(
    spark, source, output, land, run_with_crashes
):
    start = partial(taxi_busy_zones.start, spark, source, output, AVAILABLE_NOW)
    rng = random.Random(7)
    batches = [
        [int(10 ** rng.uniform(0, 5)) + shift for _ in range(4000)]
        for shift in (0, 6, 3)
    ]
    for batch_index, zones in enumerate(batches):
        lines = [make_trip_line("2024-03-10 02:30:00", zone) for zone in zones]
        land(*lines, make_trip_line("2024-03-09 23:59:59", batch_index % 2))
        if batch_index == 1:
            run_with_crashes(start)
        else:
            monitor_queries(start())

    rows = sorted(taxi_busy_zones.read(spark, output).collect())
    assert rows[:2] == [(date(2024, 3, 9), 1, 0, 2, 3), (date(2024, 3, 9), 2, 1, 1, 3)]
    top_zones = {row.pu_location_id: row.estimated_trips for row in rows[2:]}
    exact_counts = Counter(zone for zones in batches for zone in zones)
    sketch = CountMin.for_error(0.01)
    assert len(exact_counts) > sketch.width * sketch.depth
    assert [(row.place, row.day_trips) for row in rows[2:]] == [
        (n, 12000) for n in range(1, 11)
    ]
    assert list(top_zones) == sorted(
        top_zones, key=lambda zone: (-top_zones[zone], zone)
    )
    assert_sketch_estimates(
        [(top_zones[zone], exact_counts[zone], 12000) for zone in top_zones], 0.01
    )
    assert max(
        exact_counts[zone] for zone in exact_counts if zone not in top_zones
    ) <= min(top_zones.values())
    with pytest.raises(ValueError, match="another max_error"):
        start(max_error=0.1)


def test_only_changed_word_counts_are_published(
    spark, source, output, land, run_with_crashes
):
    def start():
        text_df = source.stream(spark).withColumnRenamed("line_text", "text")
        return word_counts.start(text_df, output, AVAILABLE_NOW)

    land("One two, TWO")
    run_with_crashes(start)
    land(" two three")
    monitor_queries(start())

    assert_rows(word_counts.read(spark, output), [("one", 1), ("two", 3), ("three", 1)])
    published_df = spark.read.parquet(f"{output}/counts/v0000000001").select(
        "word", "occurrences"
    )
    assert_rows(published_df, [("two", 3), ("three", 1)])


def test_rejects_existing_output_without_checkpoint(spark, source, output, land):
    land(trip("02:00", 1))
    os.makedirs(f"{output}/hours/v0000000000")
    with pytest.raises(FileExistsError, match="no progress"):
        taxi_hourly_totals.start(spark, source, output, AVAILABLE_NOW)
