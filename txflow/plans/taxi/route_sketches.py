"""Route frequency estimates from stored daily Count-Min sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from txflow.functions.clock import month_start, in_date_range
from txflow.operators.count_min import (
    COUNTER_KEY,
    COUNTER_SCHEMA,
    CountMin,
    merge_sketches,
    sketch_totals,
)
from txflow.plans.taxi.reports import ROUTE_KEY
from txflow.storage.keyed import KeyedTable

DEFAULT_ERROR = 0.001


class RouteSketches:
    """Daily sketches in ``<base_dir>/route_sketches``, all built with the same `max_error`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, max_error: float = DEFAULT_ERROR
    ):
        schema = f"pickup_date date, {COUNTER_SCHEMA}"
        key = ["pickup_date", *COUNTER_KEY]
        self.table = KeyedTable(spark, f"{base_dir}/route_sketches", schema, key)
        self.shape = CountMin.for_error(max_error)
        self.shape.require_shape_of(self.table.read())

    def write_days(
        self,
        trips: DataFrame,
        first_date: date | None = None,
        last_date: date | None = None,
    ) -> None:
        """Overwrite only the sketches in the inclusive pickup date range (all dates by default)."""
        trips_in_range = trips.filter(
            in_date_range(col("pickup_time"), first_date, last_date)
        )
        counts = (
            _select_dated_routes(trips_in_range)
            .groupBy("pickup_date", *ROUTE_KEY)
            .count()
        )
        counters = self.shape.build(counts, ROUTE_KEY, by=["pickup_date"])
        self.table.replace_where(
            in_date_range(col("pickup_date"), first_date, last_date), counters
        )

    def estimate_months(self, routes: DataFrame) -> DataFrame:
        """Merge daily sketches by month and estimate trip counts for the given months and routes."""
        month_key = ["month_start"]
        daily_sketches = _with_month_start(self.table.read())
        # Safe to broadcast: the supported date range spans at most 120,000 months.
        totals = broadcast(sketch_totals(daily_sketches, month_key))
        return (
            self.shape.estimate(
                merge_sketches(daily_sketches, month_key), routes, ROUTE_KEY, month_key
            )
            .join(totals, month_key, "left")
            .fillna({"total": 0})
            .withColumnsRenamed({"estimate": "estimated_trips", "total": "month_trips"})
        )


def routes_by_month(trips: DataFrame) -> DataFrame:
    """Return the distinct routes per month, since a sketch cannot enumerate its keys."""
    return (
        _with_month_start(_select_dated_routes(trips))
        .select("month_start", *ROUTE_KEY)
        .distinct()
    )


def _select_dated_routes(trips: DataFrame) -> DataFrame:
    return trips.select(
        col("pickup_time").cast("date").alias("pickup_date"), *ROUTE_KEY
    ).dropna()


def _with_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start(col("pickup_date")))
