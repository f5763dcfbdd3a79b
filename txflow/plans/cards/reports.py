"""Reports on booked card transactions. Account numbers and card types are compared verbatim."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from txflow.functions.clock import month_start
from txflow.functions.numbers import finite_or_null, is_finite, sum_or_zero
from txflow.operators.clipping import sigma_clip
from txflow.operators.frequent import find_heavy_hitters, merge_shard
from txflow.operators.joins import null_safe_join, lookup
from txflow.operators.median import exact_median, median_and_mad, count_values
from txflow.operators.ranking import top_per_group
from txflow.records import HIGH_VALUE_THRESHOLD
from txflow.storage.workspace import materialize

# An outlier must exceed its threshold by this margin, so rounding error cannot affect the result.
_OUTLIER_MARGIN = 0.001


def summarize_by_card_type(
    ledger_df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute volume, accounts, total, mean, exact median and high-value count per card type."""
    valid_df = ledger_df.filter(is_finite("amount"))
    group_cols = ["card_type"]
    amount = col("amount")
    count = col("count")
    amount_stats_df = exact_median(
        count_values(valid_df, group_cols, "amount"),
        group_cols,
        "amount",
        F.sum(amount * count).alias("total_amount"),
        sum_or_zero(when(amount > threshold, count)).alias("high_value_transactions"),
    )
    account_counts_df = valid_df.groupBy(*group_cols).agg(
        count_distinct("account_number").alias("accounts")
    )
    return null_safe_join(amount_stats_df, account_counts_df, group_cols).select(
        "card_type",
        count.alias("transactions"),
        "accounts",
        "total_amount",
        (col("total_amount") / count).alias("avg_amount"),
        col("median").alias("median_amount"),
        "high_value_transactions",
    )


def top_accounts_by_month(ledger_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` accounts by spend per month. Spend is rounded to cents before ranking."""
    spend_df = (
        ledger_df.filter(
            is_finite("amount") & _has_account() & col("transaction_time").isNotNull()
        )
        .groupBy(_transaction_month(), "account_number")
        .agg(
            F.count("*").alias("transactions"),
            F.round(F.sum("amount"), 2).alias("spend"),
        )
    )
    top_df = top_per_group(
        spend_df, ["month_start"], [desc("spend"), "account_number"], n
    )
    return top_df.select(
        "month_start", "place", "account_number", "transactions", "spend"
    )


def find_expired_card_use(ledger_df: DataFrame) -> DataFrame:
    """Return the accounts with a transaction strictly after the card's expiry."""
    is_expired = col("transaction_time") > col("expiry")
    expired_use_time = when(is_expired, col("transaction_time"))
    return (
        ledger_df.filter(_has_account())
        .groupBy("account_number")
        .agg(
            F.count("*").alias("transactions"),
            count_if(is_expired).alias("expired_uses"),
            sum_or_zero(when(is_expired, finite_or_null("amount"))).alias(
                "expired_amount"
            ),
            F.min(expired_use_time).alias("first_expired_use"),
            F.max(expired_use_time).alias("last_expired_use"),
        )
        .filter(col("expired_uses") > 0)
    )


def find_amount_outliers(
    ledger_df: DataFrame, num_mads: float = 10, min_rows: int = 5
) -> DataFrame:
    """Return transactions over `num_mads` median absolute deviations above their account's median.

    Medians, unlike means, are robust to the outliers being detected. Accounts with fewer than
    `min_rows` finite amounts are skipped.
    """
    account_col = "account_number"
    valid_df = ledger_df.filter(is_finite("amount") & _has_account())
    baseline_df = materialize(
        median_and_mad(
            count_values(valid_df, [account_col], "amount"), account_col, "amount"
        )
        .filter(col("count") >= min_rows)
        .selectExpr(
            account_col, "median AS median_amount", "deviation AS median_deviation"
        ),
        "usual-amounts",
    )
    threshold = col("median_amount") + num_mads * col("median_deviation")
    return (
        lookup(valid_df, baseline_df, account_col)
        .filter(col("amount") - threshold > _OUTLIER_MARGIN)
        .select(
            "txn_number", account_col, "amount", "median_amount", "median_deviation"
        )
    )


def clipped_average(ledger_df: DataFrame, num_sigmas: float = 4) -> DataFrame:
    """Compute the mean amount per card type after iterative sigma clipping."""
    clipped_df = sigma_clip(
        ledger_df.filter(is_finite("amount")), "card_type", "amount", num_sigmas
    )
    return clipped_df.withColumnsRenamed({"mean": "clipped_avg", "largest": "max_kept"})


def find_heavy_hitter_accounts(
    ledger_df: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find accounts with at least `min_share` of all transactions, using a fixed-size sketch."""
    heavy_hitters_df = find_heavy_hitters(
        ledger_df.filter(_has_account()), "account_number", min_share, max_error
    )
    return heavy_hitters_df.select(
        col("item").alias("account_number"),
        col("estimate").alias("estimated_transactions"),
        col("total").alias("total_transactions"),
    )


def estimate_distinct_accounts(ledger_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct accounts active in each month, and cumulatively through that month.

    Each month gets one HyperLogLog sketch of ``2 ** precision`` registers; 14 gives a standard
    error of 0.8%. The cumulative union has one input row per calendar month, regardless of ledger
    size, so its window needs no partitioning.
    """
    sketch = hll_sketch_agg("account_number", precision)
    monthly_df = (
        ledger_df.filter(_has_account() & col("transaction_time").isNotNull())
        .select(_transaction_month(), merge_shard(), "account_number")
        .groupBy("month_start", "_shard")
        .agg(F.count("*").alias("rows"), sketch.alias("seen"))
        .groupBy("month_start")
        .agg(F.sum("rows").alias("transactions"), hll_union_agg("seen").alias("seen"))
    )
    cumulative_sketch = hll_union_agg("seen").over(Window.orderBy("month_start"))
    return monthly_df.select(
        "month_start",
        "transactions",
        hll_sketch_estimate("seen").alias("active_accounts"),
        hll_sketch_estimate(cumulative_sketch).alias("accounts_so_far"),
    )


def _has_account() -> Column:
    return col("account_number") != ""


def _transaction_month() -> Column:
    return month_start(col("transaction_time")).alias("month_start")
