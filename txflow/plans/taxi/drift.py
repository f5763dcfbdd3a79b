"""Distribution drift between each day's landed trips and the stored baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
)

from txflow.functions.numbers import finite_or_null
from txflow.operators.joins import null_safe_join
from txflow.operators.running import with_running_total
from txflow.records.trips import parse_trips
from txflow.storage.workspace import materialize

FIELDS = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

_FIELD_VALUE_KEY = ["field_name", "value"]
_RESULT_KEY = ["landing_date", "field_name"]


def compute_feed_drift(lines: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov `distance` of finite values per landing date and field.

    A day's empirical CDF is constant between its observed values, so the maximum difference occurs
    at or just before one of them. The baseline CDF is thus built once and only looked up at those
    values.
    """
    landed = _count_values(
        parse_trips(lines), to_date("landed_at").alias("landing_date")
    )
    landed = materialize(landed, "landed-values")
    cdf_points = _count_values(stored_trips).union(
        landed.select(*_FIELD_VALUE_KEY, lit(0))
    )
    cdf_points = cdf_points.groupBy(*_FIELD_VALUE_KEY).agg(
        F.sum("count").alias("count")
    )
    baseline = with_running_total(cdf_points, ["field_name"], "value", "count")
    baseline = baseline.withColumnsRenamed(
        {n: f"stored_{n}" for n in ("count", "running", "total")}
    )

    def cdf_diff(landed_cumulative: str, baseline_cumulative: str) -> Column:
        landed_cdf = try_divide(expr(landed_cumulative), "total")
        return F.abs(landed_cdf - try_divide(expr(baseline_cumulative), "stored_total"))

    diffs = cdf_diff("running", "stored_running"), cdf_diff(
        "running - count", "stored_running - stored_count"
    )
    return (
        null_safe_join(
            with_running_total(landed, _RESULT_KEY, "value", "count"),
            baseline,
            _FIELD_VALUE_KEY,
        )
        .groupBy(*_RESULT_KEY)
        .agg(
            F.max("total").alias("landed_values"),
            F.max("stored_total").alias("stored_values"),
            F.max(greatest(*diffs)).alias("distance"),
        )
    )


def _count_values(df: DataFrame, *group_cols: Column) -> DataFrame:
    """Count the occurrences of each value per group and field.

    Non-finite values become null with a count of 0, so their field still appears in the output.
    """
    field_structs = [
        struct(lit(name), finite_or_null(name).cast("double")) for name in FIELDS
    ]
    unpivoted = df.select(
        *group_cols, inline(array(*field_structs)).alias(*_FIELD_VALUE_KEY)
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("value").alias("count"))
