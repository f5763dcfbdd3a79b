"""Reports on stored trips. Trips are not deduplicated unless a report says otherwise."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    try_divide,
    weekday,
)

from txflow.functions.clock import minutes_between
from txflow.functions.numbers import finite_or_null, is_finite
from txflow.operators.frequent import merge_shard
from txflow.operators.median import exact_median, count_values
from txflow.operators.page_rank import page_rank
from txflow.operators.ranking import top_per_group
from txflow.storage.workspace import materialize

ROUTE_KEY = ["pu_location_id", "do_location_id"]
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]

_HALF_CENT = 0.005

# The normalized rank error of a KLL sketch of size k is less than this factor divided by k.
_KLL_ERROR_FACTOR = 3.2


def top_routes(trips: DataFrame, count: int = 3) -> DataFrame:
    """Return the top destinations per pickup zone, with trip share and average finite fare."""
    routes = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("trips"),
            avg(finite_or_null("fare_amount")).alias("avg_fare"),
        )
    )
    routes = materialize(routes, "routes")
    pickups = routes.groupBy("pu_location_id").agg(F.sum("trips").alias("pickups"))
    ranked = top_per_group(
        routes, ["pu_location_id"], [desc("trips"), "do_location_id"], count
    )
    return ranked.join(pickups, "pu_location_id").select(
        "pu_location_id",
        "place",
        "do_location_id",
        "trips",
        (col("trips") / col("pickups")).alias("trip_share"),
        "avg_fare",
    )


def check_trip_quality(trips: DataFrame) -> DataFrame:
    """Count duplicate trips and failures of each data quality check per vendor."""
    expected_total = reduce(
        add, [coalesce(finite_or_null(name), lit(0.0)) for name in CHARGE_COLUMNS]
    )
    dedup_key = struct("pickup_time", "dropoff_time", *ROUTE_KEY)
    return trips.groupBy("vendor_id").agg(
        F.count("*").alias("trips"),
        _count_failures(col("dropoff_time") > col("pickup_time")).alias("bad_times"),
        _count_failures(finite_or_null("trip_distance") > 0).alias("bad_distances"),
        count_if(col("total_amount") < 0).alias("negative_totals"),
        count_if(
            F.abs(finite_or_null("total_amount") - expected_total) > _HALF_CENT
        ).alias("wrong_totals"),
        (F.count("*") - count_distinct(dedup_key)).alias("repeated_trips"),
    )


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, exact median duration and average fare by pickup ISO weekday and hour."""
    group_key = ["iso_weekday", "hour_of_day"]
    valid_trips = trips.filter(col("dropoff_time") > col("pickup_time")).select(
        (weekday("pickup_time") + 1).alias("iso_weekday"),
        hour("pickup_time").alias("hour_of_day"),
        trip_minutes().alias("minutes"),
        "fare_amount",
    )
    fare = finite_or_null("fare_amount")
    partial_aggs = [F.sum(fare).alias("fare_sum"), F.count(fare).alias("fares")]
    avg_fare = try_divide(F.sum("fare_sum"), F.sum("fares")).alias("avg_fare")
    counts = count_values(valid_trips, group_key, "minutes", *partial_aggs)
    profile = exact_median(counts, group_key, "minutes", avg_fare)
    return profile.selectExpr(
        *group_key, "count AS trips", "median AS median_minutes", "avg_fare"
    )


def fare_quantiles(trips: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of finite fares per pickup zone.

    Each estimate is an observed fare whose rank is off by at most `rank_error` times the zone's
    trip count, with 99% confidence. Tasks shuffle one KLL sketch per zone instead of raw fares.
    Sketches are merged in two stages so that no single task receives them from all other tasks.
    """
    sketch_size = max(8, math.ceil(_KLL_ERROR_FACTOR / rank_error))
    sketch = kll_sketch_agg_double("fare_amount", sketch_size)
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    quantiles = kll_sketch_get_quantile_double(merged_sketch, lit([0.5, 0.9, 0.99]))
    zone_quantiles = (
        trips.filter(col("pu_location_id").isNotNull() & is_finite("fare_amount"))
        .select("pu_location_id", "fare_amount", merge_shard())
        .groupBy("pu_location_id", "_shard")
        .agg(F.count("*").alias("trips"), sketch.alias("sketch"))
        .groupBy("pu_location_id")
        .agg(F.sum("trips").alias("trips"), quantiles.alias("fares"))
    )
    names = ["fare_p50", "fare_p90", "fare_p99"]
    quantile_columns = [
        col("fares")[index].alias(name) for index, name in enumerate(names)
    ]
    return zone_quantiles.select("pu_location_id", "trips", *quantile_columns)


def rank_zones(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Estimate each zone's steady-state share of cabs using PageRank weighted by trip count."""
    routes = trips.dropna(subset=ROUTE_KEY).groupBy(*ROUTE_KEY).count()
    edges = materialize(routes.toDF("source", "target", "weight"), "routes")
    arrivals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        page_rank(edges, damping)
        .join(arrivals, "node", "left")
        .select(
            col("node").alias("location_id"),
            coalesce("arrivals", lit(0)).alias("arrivals"),
            "score",
        )
    )


def trip_minutes() -> Column:
    """Return the wall-clock trip duration in fractional minutes."""
    return minutes_between(col("pickup_time"), col("dropoff_time"))


def _count_failures(condition: Column) -> Column:
    """Return an aggregate that counts the rows where `condition` is false or null."""
    return F.count("*") - count_if(condition)
