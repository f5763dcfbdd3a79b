"""Reports on the sequence of registered dogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct, when

from txflow.operators.ranking import bottom_n_rows


def filter_healthy(dogs_df: DataFrame) -> DataFrame:
    """Return the dogs that are known to have current shots."""
    return dogs_df.filter(col("has_current_shots"))


def average_healthy_age(dogs_df: DataFrame, sample_sizes: Sequence[int]) -> DataFrame:
    """Compute the mean age of the first n healthy dogs by `seq_no`, for each sample size n.

    A dog with a null age counts toward the sample size but is excluded from the mean.
    """
    healthy_df = filter_healthy(dogs_df).select("seq_no", "age")
    healthy_count = healthy_df.count()
    ranked_df = bottom_n_rows(healthy_df, "seq_no", max(sample_sizes), healthy_count)
    sample_aggs = [
        struct(
            lit(size).alias("sample_size"),
            count_if(col("place") <= size).alias("dogs_taken"),
            avg(when(col("place") <= size, col("age"))).alias("avg_age"),
            lit(healthy_count).cast("bigint").alias("healthy_dogs"),
        )
        for size in sample_sizes
    ]
    return ranked_df.agg(array(*sample_aggs).alias("samples")).select(inline("samples"))
