"""Reports on stored purchases: `customer_id`, `trans_date` (string or date) and `tran_amount`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    get,
    isnan,
    lit,
    when,
    year,
)

from txflow.functions.clock import month_start
from txflow.functions.fields import split_fields
from txflow.functions.numbers import finite_or_null, is_finite, sum_or_zero
from txflow.operators.median import exact_median, count_values
from txflow.operators.projection import with_columns_evaluated_once
from txflow.records import HIGH_VALUE_THRESHOLD
from txflow.records.retail import (
    filter_dated_purchases,
    has_typed_dates,
    filter_priced_purchases,
    purchase_day,
)


def is_high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Match amounts strictly above `threshold`, excluding NaN, which Spark orders highest."""
    return (col("tran_amount") > threshold) & ~isnan("tran_amount")


def high_value(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Filter to purchases above `threshold`."""
    return purchases.filter(is_high_value(threshold))


def high_value_total(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the count and sum of finite amounts above `threshold`."""
    return high_value(purchases.filter(is_finite("tran_amount")), threshold).agg(
        count("*").alias("purchases"), sum_or_zero("tran_amount").alias("total_amount")
    )


def average_amount(purchases: DataFrame) -> DataFrame:
    """Return the average of finite amounts (null if none), with included and skipped row counts."""
    amount = finite_or_null("tran_amount")
    return purchases.agg(
        count(amount).alias("purchases"),
        (count("*") - count(amount)).alias("skipped"),
        avg(amount).alias("avg_amount"),
    )


def with_month_text(purchases: DataFrame) -> DataFrame:
    """Add `month_text` and `year_text` from the second and third parts of the date string."""
    date_text = col("trans_date")
    if has_typed_dates(purchases):
        date_text = date_format(date_text, "dd-MMM-yy")
    df = with_columns_evaluated_once(purchases, _pieces=split_fields(date_text, "-"))
    date_parts = {"month_text": get("_pieces", 1), "year_text": get("_pieces", 2)}
    return df.withColumns(date_parts).drop("_pieces")


def average_by_month_text(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the count, average and high-value count of finite amounts per raw month and year.

    The strings are not validated or normalized, so ``Mar`` and ``MAR`` are separate groups.
    """
    high_value_count = count_if(is_high_value(threshold)).alias("high_value_purchases")
    return (
        with_month_text(_totals_by_date_text(purchases, high_value_count))
        .filter(col("year_text").isNotNull())
        .groupBy("month_text", "year_text")
        .agg(
            F.sum("purchases").alias("purchases"),
            (F.sum("total_amount") / F.sum("purchases")).alias("avg_amount"),
            F.sum("high_value_purchases").alias("high_value_purchases"),
        )
    )


def monthly_totals(purchases: DataFrame) -> DataFrame:
    """Return the count and sum of finite amounts per calendar month, excluding invalid dates."""
    month = month_start(purchase_day(purchases))
    return (
        with_columns_evaluated_once(_totals_by_date_text(purchases), month_start=month)
        .filter(col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def median_by_month(purchases: DataFrame) -> DataFrame:
    """Return the exact median amount per calendar month."""
    dated = filter_dated_purchases(purchases).withColumn(
        "month_start", month_start(col("day"))
    )
    counts = count_values(dated, ["month_start"], "tran_amount")
    medians = exact_median(counts, ["month_start"], "tran_amount")
    return medians.withColumnsRenamed({"count": "purchases", "median": "median_amount"})


def monthly_trend(purchases: DataFrame) -> DataFrame:
    """Return monthly averages with their 1- and 12-month lags and the year-to-date total."""
    avg_amount = col("total_amount") / col("purchases")
    monthly_stats = monthly_totals(purchases).withColumn("avg_amount", avg_amount)
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    return monthly_stats.select(
        "month_start",
        "avg_amount",
        _prior_months_average(1).alias("prev_month_avg"),
        _prior_months_average(12).alias("prev_year_avg"),
        F.sum("total_amount").over(ytd_window).alias("year_to_date_total"),
    )


def customer_summary(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Aggregate by customer. Rows with invalid dates count toward all but the date metrics."""
    high_value_amount = when(is_high_value(threshold), col("tran_amount"))
    return (
        filter_priced_purchases(purchases.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("tran_amount").alias("total_amount"),
            avg("tran_amount").alias("avg_amount"),
            sum_or_zero(high_value_amount).alias("high_value_total"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def monthly_overview(
    purchases: DataFrame, customers: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return monthly purchase metrics, with new customers counted from a `customer_summary`."""
    dated = filter_dated_purchases(purchases).withColumn(
        "month_start", month_start(col("day"))
    )
    weighted_amount = col("tran_amount") * col("count")
    monthly_stats = exact_median(
        count_values(dated, ["month_start"], "tran_amount"),
        ["month_start"],
        "tran_amount",
        (F.sum(weighted_amount) / F.sum("count")).alias("avg_amount"),
        sum_or_zero(when(is_high_value(threshold), weighted_amount)).alias(
            "high_value_total"
        ),
    )
    cohorts = customers.groupBy(month_start(col("first_date")).alias("month_start"))
    return monthly_stats.join(
        cohorts.agg(count("*").alias("joined")), "month_start", "left"
    ).select(
        "month_start",
        col("count").alias("purchases"),
        "avg_amount",
        col("median").alias("median_amount"),
        "high_value_total",
        _prior_months_average(1).alias("prev_month_avg"),
        coalesce("joined", lit(0)).alias("new_customers"),
    )


def _prior_months_average(lag_months: int) -> Column:
    """Return the average amount from `lag_months` calendar months earlier.

    Retail dates span one century, so the unpartitioned window has at most 1,200 rows.
    """
    month_window = Window.orderBy(year("month_start") * 12 + F.month("month_start"))
    return F.max("avg_amount").over(month_window.rangeBetween(-lag_months, -lag_months))


def _totals_by_date_text(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate finite amounts by raw date so each distinct date is parsed only once."""
    return (
        purchases.filter(is_finite("tran_amount"))
        .groupBy("trans_date")
        .agg(
            count("*").alias("purchases"),
            F.sum("tran_amount").alias("total_amount"),
            *extra_aggs
        )
    )
