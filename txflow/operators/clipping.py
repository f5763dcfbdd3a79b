"""Sigma clipping: iterative outlier removal until convergence.

A group's retained values always form a range, so its state fits in one row, and each iteration is a
single aggregation over the unconverged groups. To compute mean and variance in one pass, values are
centred on the previous mean and scaled by a power of two. If that normalization is numerically
unstable, e.g. after removing an extreme outlier, the iteration only updates the shift and scale.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sqrt,
    when,
)

from txflow.functions.numbers import is_finite
from txflow.operators.joins import fits_broadcast, null_safe_join
from txflow.operators.median import count_values
from txflow.storage.workspace import materialize

_INITIAL_FRAME = {"total": None, "shift": 0.0, "unit": 1.0}
# A variance is reliable if it exceeds this fraction of the squared mean and is far from underflow.
_MIN_RELATIVE_VARIANCE = 1e-4
_MIN_VARIANCE = 1e-200


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, sigmas: float
) -> DataFrame:
    """Return each group's `kept` and `removed` counts, and its `mean` and `largest` retained value.

    Each iteration removes values more than `sigmas` population standard deviations from the mean of
    the remaining values, until none are removed. Values must be finite. The input is scanned once
    and aggregated into counts per distinct value, on which the iterations run.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every value"
        )
    counts = count_values(df, [group_col], value_col).withColumnRenamed(
        value_col, "value"
    )
    initial = counts.withColumns(
        {name: lit(default) for name, default in _INITIAL_FRAME.items()}
    )
    stats, num_unconverged = _materialize_and_count_unconverged(
        _clip_once(initial, group_col, sigmas)
    )
    can_broadcast = fits_broadcast(stats)
    while num_unconverged:
        active = stats.filter("NOT settled")
        joined = null_safe_join(
            counts, broadcast(active) if can_broadcast else active, [group_col]
        )
        is_inlier = expr("value BETWEEN smallest AND largest") & _is_within_bounds(
            col("value")
        )
        clipped = _clip_once(joined.filter(is_inlier), group_col, sigmas)
        stats, num_unconverged = _materialize_and_count_unconverged(
            clipped.union(stats.filter("settled"))
        )
    return stats.selectExpr(
        group_col, "kept", "total - kept AS removed", "shift AS mean", "largest"
    )


def _clip_once(value_counts: DataFrame, group_col: str, sigmas: float) -> DataFrame:
    """Compute each group's next shift and scale, normalized `mean` and clipping radius (`reach`)."""
    weight = col("count")
    normalized = _normalize_value(col("value"))
    moments = value_counts.groupBy(group_col, *_INITIAL_FRAME).agg(
        F.sum(weight).alias("kept"),
        (F.sum(normalized * weight) / F.sum(weight)).alias("mean"),
        (F.sum(normalized * normalized * weight) / F.sum(weight)).alias("mean_square"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )

    mean, scale, min_value, max_value = map(
        col, ("mean", "unit", "smallest", "largest")
    )
    variance = col("mean_square") - mean * mean
    min_variance = greatest(_MIN_RELATIVE_VARIANCE * mean * mean, lit(_MIN_VARIANCE))
    is_reliable = is_finite(variance) & (variance > min_variance)
    next_shift = greatest(
        least((col("shift") / scale + mean) * scale, max_value), min_value
    )
    next_scale = F.pow(
        2.0, floor(log2(greatest(-min_value, max_value, lit(1e-300)) / 2))
    )
    rescaled = moments.withColumns(
        {
            "total": coalesce("total", "kept"),
            "shift": next_shift,
            "unit": next_scale,
            "mean": (mean - _normalize_value(next_shift)) * (scale / next_scale),
            "reach": when(is_reliable, sigmas * sqrt(variance) * (scale / next_scale)),
        }
    )
    no_outliers = (
        isnotnull("reach") & _is_within_bounds(min_value) & _is_within_bounds(max_value)
    )
    return rescaled.withColumn("settled", (min_value == max_value) | no_outliers).drop(
        "mean_square"
    )


def _normalize_value(value: Column) -> Column:
    return value / col("unit") - col("shift") / col("unit")


def _is_within_bounds(value: Column) -> Column:
    return isnull("reach") | (
        F.abs(_normalize_value(value) - col("mean")) <= col("reach")
    )


def _materialize_and_count_unconverged(stats: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the group statistics and count the unconverged groups during the write."""
    observation = Observation()
    num_unconverged = count_if(~col("settled")).alias("unsettled")
    return (
        materialize(stats.observe(observation, num_unconverged), "clipping"),
        observation.get["unsettled"],
    )
