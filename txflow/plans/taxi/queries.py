"""Taxi jobs, reports and models on the `taxi_lines` and `taxi_trips` tables of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.taxi import arrivals, drift, fleet, loads, models, reports
from txflow.plans.taxi.backfill import backfill_hourly
from txflow.plans.taxi.route_sketches import RouteSketches, routes_by_month
from txflow.plans.taxi.store import TripStore
from txflow.sources.tables import read_table, table_path
from txflow.storage.workspace import make_work_folder


def taxi_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files and return the parsed trips."""
    input_path = table_path(data_dir, "taxi_lines")
    return loads.ingest(
        spark, input_path, make_work_folder(spark, "taxi-ingest")
    ).accepted


def taxi_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines and return them with the rejection reason."""
    input_path = table_path(data_dir, "taxi_lines")
    return loads.quarantine(
        spark, input_path, make_work_folder(spark, "taxi-quarantine")
    )


def taxi_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals of the trip files per pickup zone and payment type."""
    input_path = table_path(data_dir, "taxi_lines")
    return loads.write_batch_totals(
        spark, input_path, make_work_folder(spark, "taxi-totals")
    ).totals


def taxi_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and revenue per pickup hour from the trip files in a single batch."""
    return arrivals.hourly_totals(read_table(spark, data_dir, "taxi_lines"))


def taxi_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving trips and revenue, at thresholds of 10 minutes to a week past their hour."""
    return arrivals.late_arrivals(read_table(spark, data_dir, "taxi_lines"))


def taxi_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field drift between each day's incoming trips and the stored trips."""
    return drift.compute_feed_drift(
        read_table(spark, data_dir, "taxi_lines"), _trips(spark, data_dir)
    )


def taxi_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trip files into a copy of the stored trips and return merge metrics per date."""
    store = TripStore(spark, make_work_folder(spark, "taxi-store"))
    store.start_from(_trips(spark, data_dir))
    return store.merge(table_path(data_dir, "taxi_lines"))


def taxi_zone_hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the table of trip count and revenue per hour and pickup zone."""
    return backfill_hourly(
        _trips(spark, data_dir), make_work_folder(spark, "taxi-hours")
    )


def taxi_route_sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and merge them to estimate monthly trip counts per route."""
    trips = _trips(spark, data_dir)
    sketches = RouteSketches(spark, make_work_folder(spark, "taxi-routes"))
    sketches.write_days(trips)
    return sketches.estimate_months(routes_by_month(trips))


def taxi_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per pickup zone."""
    return reports.top_routes(_trips(spark, data_dir))


def taxi_trip_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality failures and duplicate trips per vendor."""
    return reports.check_trip_quality(_trips(spark, data_dir))


def taxi_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand, duration and fare by weekday and hour."""
    return reports.weekly_profile(_trips(spark, data_dir))


def taxi_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips and occupied minutes per hour."""
    return fleet.hourly_utilization(_trips(spark, data_dir))


def taxi_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare percentiles per pickup zone."""
    return reports.fare_quantiles(_trips(spark, data_dir))


def taxi_zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the steady-state share of cabs in each zone with PageRank."""
    return reports.rank_zones(_trips(spark, data_dir))


def taxi_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear fare model to the standard-rate trips."""
    return models.fit_fare_model(_trips(spark, data_dir))


def taxi_tip_model(
    spark: SparkSession, data_dir: str, first_scored_date: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict tip probability for card-paid trips from a cutoff date, training on earlier ones."""
    return models.score_tips(_trips(spark, data_dir), first_scored_date)


def taxi_demand_forecast(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 2, 23)
) -> DataFrame:
    """Forecast one week of hourly pickups per zone from the preceding twelve weeks."""
    return models.forecast_demand(_trips(spark, data_dir), first_date)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")
