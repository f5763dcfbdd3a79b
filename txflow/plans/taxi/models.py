"""Fare, tip and hourly demand models trained on the stored trips."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    make_dt_interval,
    pmod,
    posexplode,
    sqrt,
    var_pop,
    when,
)

from txflow.functions.clock import midnight
from txflow.functions.numbers import finite_or_null, is_finite, sum_or_zero
from txflow.plans.taxi.reports import trip_minutes
from txflow.storage.workspace import materialize

STANDARD_RATE = 1
CARD_PAYMENT = 1
DISPATCHED_TRIP = 2

# Upper bounds on a plausible metered fare, distance and duration.
MAX_FARE = 500
MAX_MILES = 100
MAX_MINUTES = 180

HOURS_PER_WEEK = 168

# Miles and minutes are treated as collinear below this fraction of unexplained variance (1 - r^2).
_COLLINEARITY_TOLERANCE = 1e-12
# Prior strength: above this many expected trips in an hour, zone history outweighs the city prior.
_PRIOR_TRIPS = 50.0
# Tip model bucket widths: natural-log units for continuous features, hours for the time of day.
_LOG_STEP = 0.2
_DAY_PART_HOURS = 2


def fit_fare_model(trips: DataFrame) -> DataFrame:
    """Fit the base fare and the per-mile and per-minute rates by ordinary least squares.

    Only plausible standard-rate trips are used. Means and covariances are computed in one pass,
    and the two normal equations are solved in closed form. The coefficients are null when there
    is no unique solution.
    """
    training_data = trips.filter(col("ratecode_id") == STANDARD_RATE).select(
        col("fare_amount").alias("fare"),
        col("trip_distance").alias("miles"),
        trip_minutes().alias("minutes"),
    )
    for name, limit in {
        "fare": MAX_FARE,
        "miles": MAX_MILES,
        "minutes": MAX_MINUTES,
    }.items():
        training_data = training_data.filter((col(name) > 0) & (col(name) <= limit))

    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_miles_fare = covar_pop("miles", "fare")
    cov_minutes_fare = covar_pop("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / divisor
    base_fare = avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")
    residual_var = (
        var_pop("fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return training_data.agg(
        count("*").alias("trips"),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
    )


def score_tips(trips: DataFrame, first_scored_date: date) -> DataFrame:
    """Train a tip model on card-paid trips before `first_scored_date` and score the later ones.

    Tips are only recorded for card payments. The model is a logistic regression on features known
    before payment; the tip and the total that includes it are excluded to avoid target leakage.

    Features are bucketed, so the trips are scanned once and aggregated to a count per combination
    of features and label. Training iterates over these weighted rows, whose number is bounded
    regardless of the number of trips.
    """
    feature_columns = _tip_features()
    card_trips = trips.filter(
        (col("payment_type") == CARD_PAYMENT)
        & col("pickup_time").isNotNull()
        & is_finite("tip_amount")
    ).withColumns({**feature_columns, "tipped": col("tip_amount") > 0})
    is_training = col("pickup_time") < midnight(first_scored_date)
    training_counts = materialize(
        card_trips.filter(is_training).groupBy(*feature_columns, "tipped").count(),
        "tip-kinds",
    )

    features = [name for name in feature_columns if name != "day_part"]
    features += [f"double(day_part = {part})" for part in range(24 // _DAY_PART_HOURS)]
    probability = _fit_tip_probability(training_counts, features).alias(
        "tip_probability"
    )
    return card_trips.filter(~is_training).select("trip_id", "tipped", probability)


def forecast_demand(
    trips: DataFrame, first_date: date, history_weeks: int = 12
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week starting on `first_date`.

    The baseline is each zone's volume times the citywide share of each hour of the week, both
    computed over the preceding `history_weeks`. A gamma-Poisson estimate then adjusts it towards
    the zone's own history for that hour. Busier zones get a stronger adjustment, which avoids
    overfitting to noise in low-volume zones.
    """
    day_offset = datediff("pickup_time", lit(first_date.isoformat()))
    start = midnight(first_date)
    one_week = make_dt_interval(days=lit(7))
    in_time_range = (col("pickup_time") >= start - one_week * history_weeks) & (
        col("pickup_time") < start + one_week
    )
    hour_of_week = pmod(day_offset * 24 + F.hour("pickup_time"), lit(HOURS_PER_WEEK))
    counts = materialize(
        trips.filter(in_time_range & col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", hour_of_week.alias("hour"))
        .agg(
            count_if(day_offset < 0).alias("past"),
            count_if(day_offset >= 0).alias("actual_trips"),
        ),
        "demand",
    )

    history_by_hour = dict(counts.groupBy("hour").sum("past").collect())
    weights = [history_by_hour.get(hour, 0) + 0.5 for hour in range(HOURS_PER_WEEK)]
    shares = lit([weight / sum(weights) for weight in weights])
    zone_hours = (
        counts.groupBy("pu_location_id")
        .agg(F.sum("past").alias("volume"))
        .filter(col("volume") > 0)
        .select("*", posexplode(shares).alias("hour", "share"))
        .join(counts, ["pu_location_id", "hour"], "left")
        .fillna(0, ["past", "actual_trips"])
    )
    expected = col("volume") * col("share")
    correction = (col("past") + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    return zone_hours.select(
        "pu_location_id",
        (start + make_dt_interval(hours=col("hour"))).alias("hour_start"),
        "actual_trips",
        (expected * correction / history_weeks).alias("predicted_trips"),
    )


def _tip_features() -> dict[str, Column]:
    """Build small non-null integer features. Missing values become 0 and outliers are clamped."""
    flags = {
        "dispatched": col("trip_type") == DISPATCHED_TRIP,
        "special_rate": col("ratecode_id") != STANDARD_RATE,
        "tolled": finite_or_null("tolls_amount") > 0,
        "congested": finite_or_null("congestion_surcharge") > 0,
    }
    continuous = {
        "miles_step": _clamp(finite_or_null("trip_distance"), MAX_MILES),
        "fare_step": _clamp(finite_or_null("fare_amount"), MAX_FARE),
        "minutes_step": _clamp(trip_minutes(), MAX_MINUTES),
    }
    return {
        **{name: when(flag, 1).otherwise(0) for name, flag in flags.items()},
        **{name: floor(log1p(value) / _LOG_STEP) for name, value in continuous.items()},
        "passengers": floor(_clamp(col("passenger_count"), 9)),
        "day_part": floor(F.hour("pickup_time") / _DAY_PART_HOURS),
    }


def _fit_tip_probability(training_counts: DataFrame, features: list[str]) -> Column:
    """Fit `tipped` on the SQL expressions in `features` and return the probability expression."""
    tipped_sum = sum_or_zero(when(col("tipped"), col("count")))
    num_trips, num_tipped = training_counts.agg(
        sum_or_zero("count"), tipped_sum
    ).first()
    if num_tipped in (0, num_trips):
        return lit((num_tipped + 1) / (num_trips + 2))
    training_data = training_counts.select(
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
        col("tipped").cast("double").alias("label"),
        "count",
    )
    # Regularization weakens as the trip count grows, like a fixed prior on the coefficients.
    regression = LogisticRegression(
        weightCol="count", regParam=10 / num_trips, maxIter=30, tol=1e-4
    )
    model = regression.fit(training_data)
    terms = [
        f"{weight}D * {name}"
        for weight, name in zip(model.coefficients.toArray(), features)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def _clamp(value: Column, upper_bound: float) -> Column:
    return least(greatest(value, lit(0.0)), lit(float(upper_bound)))
