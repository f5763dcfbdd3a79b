"""Test frequency sketch error bounds when cardinality far exceeds the number of counters."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from tests.support import assert_heavy_hitters, assert_rows
from txflow.operators.count_min import CountMin, merge_sketches, sketch_totals
from txflow.operators.frequent import find_heavy_hitters


@pytest.fixture(scope="module")
def items(spark):
    """Return 200,000 rows over three days with a long-tailed distribution of about 60,000 items."""
    uniform = pmod(xxhash64("id"), lit(10**6)) / 10**6
    item = floor(F.pow(10**6, uniform)).cast("string")
    df = spark.range(200_000, numPartitions=7)
    return df.select((col("id") % 3).alias("day"), item.alias("item"))


def test_heavy_hitters_stay_within_error_bounds(items):
    exact_counts = dict(items.groupBy("item").count().collect())
    assert_heavy_hitters(
        find_heavy_hitters(items, "item", 0.005, 0.001).collect(),
        exact_counts,
        0.005,
        0.001,
    )


def test_heavy_hitters_require_max_error_below_min_share(items):
    with pytest.raises(ValueError):
        find_heavy_hitters(items, "item", 0.01, 0.01)


def test_count_min_never_undercounts_and_rarely_exceeds_error_bound(items):
    counts_df = items.groupBy("item").count()
    count_min = CountMin.for_error(0.001)
    sketch_df = count_min.build(counts_df, ["item"])
    estimates = (
        count_min.estimate(sketch_df, items, ["item"]).join(counts_df, "item").collect()
    )

    assert sketch_df.count() <= count_min.width * count_min.depth < len(estimates)
    assert CountMin.of(sketch_df) == count_min
    assert_rows(sketch_totals(sketch_df), [(200_000,)])
    assert all(estimate >= count for _, estimate, count in estimates)
    assert sum(
        estimate > count + 200 for _, estimate, count in estimates
    ) <= 0.005 * len(estimates)


def test_merged_sketches_match_full_dataset_sketch(items):
    count_min = CountMin.for_error(0.01)
    daily_sketches_df = count_min.build(
        items.groupBy("day", "item").count(), ["item"], by=["day"]
    )
    full_sketch_df = count_min.build(items.groupBy("item").count(), ["item"])
    assert_rows(merge_sketches(daily_sketches_df), full_sketch_df.collect())
