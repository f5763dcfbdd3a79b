"""Exact medians for groups of any size. An even count yields the mean of the two middle values.

Rows are pre-aggregated into value counts to reduce skew. Spark's ``percentile`` holds all distinct
values of a group in the memory of one task, so it is used only for groups measured to have low
cardinality. The other groups are range-partitioned into evenly sized partitions. Per-partition
counts identify the partition that contains a group's median, and only that partition is searched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, spark_partition_id

from txflow.operators.joins import broadcast_if_small, null_safe_join, lookup
from txflow.settings import task_value_limit
from txflow.storage.workspace import materialize


def count_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize the `count` of each non-null value per group, along with any `extra_aggs`."""
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col)
    return materialize(
        grouped.agg(count("*").alias("count"), *extra_aggs), "value-counts"
    )


def exact_median(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `count`, any `extra_aggs` and `median` per group from `count_values` output."""
    aggs = [F.sum("count").alias("count"), *extra_aggs]
    small_df, large_df = _split_by_group_size(counts_df, group_cols)
    small_stats_df = small_df.groupBy(*group_cols).agg(
        *aggs, _weighted_median(col(value_col)).alias("median")
    )
    if large_df is None:
        return small_stats_df
    medians_df = _distributed_median(large_df, group_cols, value_col).drop("count")
    return small_stats_df.unionByName(
        null_safe_join(large_df.groupBy(*group_cols).agg(*aggs), medians_df, group_cols)
    )


def median_and_mad(counts_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute `count`, `median` and median absolute `deviation` per key.

    `counts_df` is the output of `count_values`, with non-null keys.
    """
    abs_deviation = F.abs(col(value_col) - col("median"))
    small_df, large_df = _split_by_group_size(counts_df, [key_col])
    small_stats_df = (
        small_df.withColumn(
            "median", _weighted_median(col(value_col)).over(Window.partitionBy(key_col))
        )
        .groupBy(key_col, "median")
        .agg(
            F.sum("count").alias("count"),
            _weighted_median(abs_deviation).alias("deviation"),
        )
        .select(key_col, "count", "median", "deviation")
    )
    if large_df is None:
        return small_stats_df
    medians_df = materialize(
        _distributed_median(large_df, [key_col], value_col), "medians"
    )
    deviations_df = lookup(large_df, medians_df.drop("count"), key_col).withColumn(
        "_distance", abs_deviation
    )
    mad_df = _distributed_median(deviations_df, [key_col], "_distance")
    return small_stats_df.unionByName(
        medians_df.join(mad_df.selectExpr(key_col, "median AS deviation"), key_col)
    )


def _split_by_group_size(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split value counts into groups that fit in one task and larger groups (None if all fit)."""
    exceeds_limit = count("*") > task_value_limit(counts_df.sparkSession)
    large_groups_df = (
        counts_df.groupBy(*group_cols)
        .agg(exceeds_limit.alias("_large"))
        .filter("_large")
    )
    if large_groups_df.isEmpty():
        return counts_df, None
    flagged_df = null_safe_join(
        counts_df,
        broadcast_if_small(materialize(large_groups_df, "large")),
        group_cols,
        "left",
    )
    return flagged_df.filter("_large IS NULL").drop("_large"), flagged_df.filter(
        "_large"
    ).drop("_large")


def _weighted_median(value: Column) -> Column:
    return percentile(value, 0.5, col("count"))


def _distributed_median(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    partitioned_df = counts_df.select(
        *group_cols, value_col, "count"
    ).repartitionByRange(*group_cols, value_col)
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )

    group_window = Window.partitionBy(*group_cols)
    median_partitions_df = (
        materialized_df.groupBy(*group_cols, "_slice")
        .agg(F.sum("count").alias("count"))
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn("_before", _count_before(group_window.orderBy("_slice")))
        .filter(_contains_median())
        .drop("count")
    )

    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(value_col)
    return (
        null_safe_join(materialized_df, median_partitions_df, [*group_cols, "_slice"])
        .withColumn("_before", col("_before") + _count_before(partition_window))
        .filter(_contains_median())
        .groupBy(*group_cols)
        .agg(
            F.max("_total").alias("count"),
            (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"),
        )
    )


def _count_before(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("count").over(running_window) - col("count")


def _contains_median() -> Column:
    """Check that at most half of the group precedes this value range and at most half follows."""
    preceding_count = col("_before")
    total = col("_total")
    return (2 * preceding_count <= total) & (
        2 * (preceding_count + col("count")) >= total
    )
