"""Test exact operators against brute-force results on data with skewed keys or values."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.support import assert_rows, physical_plan
from txflow.operators.joins import (
    fits_broadcast,
    null_safe_join,
    lookup,
    skew_safe_semi_join,
    skew_safe_anti_join,
)
from txflow.operators.median import exact_median, median_and_mad, count_values
from txflow.operators.ranking import (
    bottom_n_rows,
    with_global_row_number,
    top_per_group,
)
from txflow.operators.sums import sum_by_type
from txflow.settings import TASK_VALUE_LIMIT


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return groups


def median(values):
    return statistics.median_low(values) / 2 + statistics.median_high(values) / 2


@pytest.fixture(
    params=[(3, 0), (40, 0), (3, 1000)], ids=["few slices", "many slices", "one task"]
)
def skewed_rows(request, as_if_large, configure):
    num_partitions, limit = request.param
    configure({"spark.sql.shuffle.partitions": num_partitions, TASK_VALUE_LIMIT: limit})
    rng = random.Random(num_partitions)
    rows = [
        (
            rng.choice([0, None, rng.randrange(40)]),
            rng.choice([None, -0.0, 0.0, rng.gauss()]),
        )
        for _ in range(400)
    ]
    rows += [(50, float(value)) for value in range(200)]
    return rows + [(51, 1e308), (51, 1.5e308), (52, None)]


def test_exact_median(spark, skewed_rows):
    expected = [
        (key, len(v), max(v), median(v)) for key, v in group_by_key(skewed_rows).items()
    ]
    df = spark.createDataFrame(skewed_rows, "key int, value double")
    counts_df = count_values(df, ["key"], "value")
    assert_rows(exact_median(counts_df, ["key"], "value", F.max("value")), expected)


def test_median_absolute_deviation(spark, skewed_rows):
    rows = [row for row in skewed_rows if row[0] is not None]
    expected = [
        (
            key,
            len(values),
            median(values),
            median([abs(v - median(values)) for v in values]),
        )
        for key, values in group_by_key(rows).items()
    ]
    counts_df = count_values(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert_rows(median_and_mad(counts_df, "key", "value"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_when_ties_span_range_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([5, 5, rng.randrange(12)]) for _ in range(900)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    assert_rows(
        with_global_row_number(df, [desc("value")]),
        enumerate(sorted(values, reverse=True), 1),
    )


@pytest.mark.parametrize("count", [1, 10, 999, 4000, 9000])
def test_bottom_n_rows_with_keys_beyond_double_precision(spark, count):
    keys = [2**60 + offset for offset in random.Random(2).sample(range(20_000), 5000)]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    assert_rows(
        bottom_n_rows(df, "key", count, len(keys)), enumerate(sorted(keys)[:count], 1)
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_per_group(spark, count):
    rows = [
        (key, value)
        for key, size in {1: 3000, 2: 2, None: 9}.items()
        for value in range(size)
    ]
    expected = [
        (key, value, rank)
        for key, values in group_by_key(rows).items()
        for rank, value in enumerate(sorted(values, reverse=True)[:count], 1)
    ]
    df = spark.createDataFrame(rows, "key int, value int")
    assert_rows(top_per_group(df, ["key"], [desc("value")], count), expected)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_without_broadcast_avoids_skew_from_hot_and_null_keys(spark):
    join_key = when(col("id") % 4 < 2, 7).when(col("id") % 4 == 2, col("id"))
    fact_df = spark.range(8000, numPartitions=16).select(join_key.alias("key"), "id")
    dimension_df = spark.range(5000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup(fact_df, dimension_df, "key")

    expected = [
        (k, id_, -k if k is not None and k < 5000 else None)
        for k, id_ in fact_df.collect()
    ]
    assert_rows(joined_df, expected)
    assert "Broadcast" not in physical_plan(joined_df)
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_fits_broadcast_accounts_for_string_bytes(spark, configure):
    configure({"spark.txflow.broadcastLimitBytes": 1000})
    assert fits_broadcast(spark.createDataFrame([("a",), (None,)], "key string"))
    assert not fits_broadcast(spark.createDataFrame([("a" * 1000,)], "key string"))


def test_semi_and_anti_joins_preserve_duplicates_and_never_match_null_keys(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    fact_df = spark.createDataFrame(rows, "name string, key int")
    keys_df = spark.createDataFrame([(1,), (None,)], "key int")
    assert_rows(skew_safe_semi_join(fact_df, keys_df), [("a", 1), ("a", 1)])
    assert_rows(skew_safe_anti_join(fact_df, keys_df), [("b", 2), ("c", None)])


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), (4, 2)], "key int, a int")
    assert_rows(
        null_safe_join(left_df, left_df.toDF("key", "b"), ["key"]),
        [(None, 1, 1), (4, 2, 2)],
    )


def test_sum_by_type_aggregates_supported_types_and_rejects_strings(spark):
    schema = "number int, flag boolean, record struct<salary: int, retired: boolean>"
    rows = [(2**31 - 1, False, (5, None)), (2, True, None), (None, None, (6, False))]
    assert_rows(
        sum_by_type(spark.createDataFrame(rows, schema)),
        [(2**31 + 1, True, (11, False))],
    )
    assert_rows(
        sum_by_type(spark.createDataFrame([], schema)), [(0, False, (0, False))]
    )
    with pytest.raises(TypeError, match="string"):
        sum_by_type(spark.createDataFrame([], "name string"))
