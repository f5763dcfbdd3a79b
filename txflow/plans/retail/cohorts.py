"""Customer cohort analysis by month of first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, months_between, sequence

from txflow.functions.clock import month_start
from txflow.records.retail import filter_dated_purchases
from txflow.storage.workspace import materialize


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and spend per cohort, through the latest month with any purchase.

    Only purchases with a customer ID, a valid date and a finite amount are included. They are
    pre-aggregated by customer and month, so each window partition has at most 1,200 rows.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = months_between("month", "cohort_month").cast("int")
    activity = materialize(
        filter_dated_purchases(purchases.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id", month_start(col("day")).alias("month"))
        .agg(F.sum("tran_amount").alias("amount"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"), F.sum("amount").alias("total_amount")
        )
        .withColumn("months_since", months_since),
        "cohorts",
    )
    cohort_sizes = activity.filter("months_since = 0")
    month_spine = cohort_sizes.withColumn(
        "month", activity.agg(F.max("month")).scalar()
    ).select(
        "cohort_month",
        explode(sequence(lit(0), months_since)).alias("months_since"),
        col("active_customers").alias("cohort_customers"),
    )
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_customers"])
        .selectExpr(
            *month_spine.columns,
            "active_customers",
            "active_customers / cohort_customers AS retention",
            "coalesce(total_amount, 0) AS total_amount",
        )
    )
