"""Tests for the taxi models against a least-squares reference and held-out trips."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from tests.support import assert_rows, run_sql
from txflow.plans.taxi import models, queries
from txflow.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "hostile"])
def test_fare_model_matches_least_squares(spark, folder_of, tables):
    training_sql = """
        SELECT 1, trip_distance, epoch(dropoff_time - pickup_time) / 60 AS minutes, fare_amount
        FROM taxi_trips
        WHERE ratecode_id = 1 AND fare_amount > 0 AND fare_amount <= 500
            AND trip_distance > 0 AND trip_distance <= 100 AND minutes > 0 AND minutes <= 180
    """
    trips = np.array(run_sql(folder_of(tables), training_sql).fetchall())
    coefficients, (squared_error,), *_ = np.linalg.lstsq(trips[:, :3], trips[:, 3])
    expected = (len(trips), *coefficients, np.sqrt(squared_error / len(trips)))
    assert_rows(queries.taxi_fare_model(spark, folder_of(tables)), [expected])


@pytest.mark.parametrize(
    ("rides", "prices"),
    [
        ([(1.0, 4), (2.5, 5), (0.3, 20), (7.0, 9)], (3, 2, 0.5, 0)),
        ([(0.1, 1), (0.2, 2), (0.7, 7)], (None,) * 4),
        ([(0.1, 1), (0.1, 2), (0.1, 7)], (None,) * 4),
        ([(1.3, 4), (2.9, 5)], (None,) * 4),
    ],
    ids=["exact meter", "constant speed", "constant distance", "two trips"],
)
def test_fare_model_returns_coefficients_only_for_full_rank_input(spark, rides, prices):
    start = datetime(2024, 3, 10, 1, 58)
    trips = spark.createDataFrame(
        [
            (
                1,
                3 + 2 * miles + minutes / 2,
                miles,
                start,
                start + timedelta(minutes=minutes),
            )
            for miles, minutes in rides
        ],
        "ratecode_id int, fare_amount double, trip_distance double, "
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz",
    )
    assert tuple(models.fit_fare_model(trips).first()) == pytest.approx(
        (len(rides), *prices), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_tip_model_auc_and_calibration_on_holdout(spark, folder_of, tables):
    holdout_sql = """
        SELECT trip_id, tip_amount > 0 FROM taxi_trips
        WHERE payment_type = 1 AND isfinite(tip_amount) AND pickup_time >= '2024-02-01'
    """
    df = queries.taxi_tip_model(spark, folder_of(tables))
    assert_rows(
        df.select("trip_id", "tipped"),
        run_sql(folder_of(tables), holdout_sql).fetchall(),
    )

    scores = df.toPandas()
    n_pos = scores.tipped.sum()
    n_neg = (~scores.tipped).sum()
    mann_whitney_u = (
        scores.tip_probability.rank()[scores.tipped].sum() - n_pos * (n_pos + 1) / 2
    )
    assert scores.tip_probability.between(0, 1).all()
    assert mann_whitney_u / (n_pos * n_neg) >= 0.72
    assert scores.tip_probability.mean() == pytest.approx(
        scores.tipped.mean(), abs=0.05
    )


def test_tip_model_has_no_target_leakage(spark, folder_of):
    trips = read_table(spark, folder_of("hostile"), "taxi_trips")
    is_scored = (to_date("pickup_time") >= "2024-03-01") & col("tip_amount").between(
        0, 9
    )
    columns = ["tip_amount", "total_amount"]
    altered = trips.withColumns(
        {c: when(is_scored, 3.0).otherwise(col(c)) for c in columns}
    )
    before = models.score_tips(trips, date(2024, 3, 1)).drop("tipped")
    after = models.score_tips(altered, date(2024, 3, 1)).drop("tipped")
    assert (
        before.where(col("tip_probability").between(0, 1)).count() == before.count() > 0
    )
    assert_rows(after, before.collect())


@pytest.mark.parametrize(("tables", "allowed_error"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_demand_forecast_beats_hourly_mean_baseline(
    spark, folder_of, tables, allowed_error
):
    baseline_sql = """
        SELECT pu_location_id, count(*) / 2016 FROM taxi_trips
        WHERE pu_location_id IS NOT NULL AND pickup_time::DATE BETWEEN '2023-12-01' AND '2024-02-22'
        GROUP BY 1
    """
    actuals_sql = """
        SELECT pu_location_id, date_trunc('hour', pickup_time), count(*) FROM taxi_trips
        WHERE pickup_time::DATE BETWEEN '2024-02-23' AND '2024-02-29' GROUP BY 1, 2
    """
    zone_means = dict(run_sql(folder_of(tables), baseline_sql).fetchall())
    rows = queries.taxi_demand_forecast(spark, folder_of(tables)).collect()

    assert len({row[:2] for row in rows}) == len(rows) == 168 * len(zone_means)
    assert_rows(
        [row[:3] for row in rows if row.actual_trips],
        [
            row
            for row in run_sql(folder_of(tables), actuals_sql).fetchall()
            if row[0] in zone_means
        ],
    )
    baseline, actual, predicted = np.array(
        [(zone_means[row[0]], *row[2:]) for row in rows]
    ).T
    assert (predicted >= 0).all()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert ((predicted - actual) ** 2).sum() <= allowed_error * (
        (baseline - actual) ** 2
    ).sum()


def test_demand_forecast_has_no_leakage_from_forecast_week(spark, folder_of):
    trips = read_table(spark, folder_of("hostile"), "taxi_trips")
    full_data_forecast, history_only_forecast = (
        models.forecast_demand(df, date(2024, 3, 8)).drop("actual_trips")
        for df in (trips, trips.where(to_date("pickup_time") < "2024-03-08"))
    )
    assert_rows(full_data_forecast, history_only_forecast.collect())
