"""Materialization of intermediate tables, and a skew-aware join using precomputed key counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from txflow import settings
from txflow.storage.workspace import materialize

MAX_HOT_KEYS = 4096

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_and_release_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and let Spark clean up upstream shuffle files."""
    spark = df.sparkSession
    with settings.applied(
        spark, settings.get_unset_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    ):
        return materialize(df, label)


def skew_aware_join(
    df: DataFrame,
    key_counts: DataFrame,
    join_key: str,
    count_col: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join `df` with `key_counts`, which has one narrow row per key with its `count_col`.

    Keys with more than 1 / `max_hot_keys` of all rows are hot, so there are always fewer than
    `max_hot_keys` of them. Hot keys use a broadcast join; only the remaining rows are shuffled.
    Both inputs are read twice, so pass materialized tables.
    """
    (total_rows,) = key_counts.agg(F.sum(count_col)).first()
    hot_df = broadcast(
        key_counts.filter(col(count_col) > (total_rows or 0) / max_hot_keys)
    )
    return df.join(hot_df, join_key).unionByName(
        df.join(hot_df, join_key, "left_anti").join(key_counts, join_key)
    )
