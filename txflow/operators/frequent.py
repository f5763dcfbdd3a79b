"""Heavy hitters from Spark's frequent-items sketch, whose size depends only on the error bound.

An estimate is never below the true count and exceeds it by at most `max_error` times the number
of items. Filtering on an estimated share of at least `min_share` therefore returns every item with
that share and none with less than ``min_share - max_error``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# The error of a sketch with m counters is at most this factor times (number of items / m).
_SKETCH_ERROR_FACTOR = 3.5
_NUM_MERGE_SHARDS = 256


def merge_shard() -> Column:
    """Return a shard key for merging per-task sketches in two stages instead of in a single task."""
    return (spark_partition_id() % _NUM_MERGE_SHARDS).alias("_shard")


def find_heavy_hitters(
    df: DataFrame, item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return a column's non-null heavy hitters as `item`, `estimate` and the exact `total`.

    Scans the input once and shuffles only the sketches.
    """
    top_k, max_tracked = _sketch_size(min_share, max_error)
    sketch = call_function("approx_top_k_accumulate", col(item_col), max_tracked)
    shards = (
        df.filter(col(item_col).isNotNull())
        .select(item_col, merge_shard())
        .groupBy("_shard")
        .agg(sketch.alias("summary"), count("*").alias("total"))
    )
    merged = call_function("approx_top_k_combine", col("summary"), max_tracked)
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    top_items = shards.groupBy(lit("all")).agg(
        call_function("approx_top_k_estimate", merged, top_k).alias("items"),
        F.sum("total").alias("total"),
    )
    return top_items.select(
        inline(_filter_heavy_hitters(min_share)).alias("item", "estimate"), "total"
    )


def find_heavy_hitters_per_group(
    df: DataFrame, by: Sequence[str], item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return each group's exact `total` of non-null values and its heavy hitters as array `items`.

    This is a single aggregation, so it also supports streaming, with the sketches as its state.
    """
    candidates = call_function(
        "approx_top_k", col(item_col), *_sketch_size(min_share, max_error)
    )
    return (
        df.filter(col(item_col).isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("total"), candidates.alias("items"))
        .withColumn("items", _filter_heavy_hitters(min_share))
    )


def _filter_heavy_hitters(min_share: float) -> Column:
    return F.filter("items", lambda entry: entry["count"] / col("total") >= min_share)


def _sketch_size(min_share: float, max_error: float) -> tuple[Column, Column]:
    """Return the maximum number of heavy hitters and the number of counters `max_error` requires."""
    if not 0 < max_error < min_share <= 1:
        raise ValueError("expected 0 < max_error < min_share <= 1")
    top_k = math.ceil(1 / (min_share - max_error))
    return lit(top_k), lit(max(top_k, math.ceil(_SKETCH_ERROR_FACTOR / max_error)))
