"""Join helpers that broadcast based on measured size and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BinaryType, StringType

from txflow.operators.frequent import find_heavy_hitters
from txflow.settings import broadcast_limit, shuffle_partitions

_HOT_KEY_SHARE = 0.001


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a join condition that treats nulls as equal, matching ``groupBy`` semantics."""
    return [left[name].eqNullSafe(right[name]) for name in join_keys]


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to an aggregated DataFrame, treating null join keys as equal."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def row_size_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes. Assumes a flat schema."""
    var_length_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))
    ]
    lengths = [f"coalesce(octet_length(`{name}`), 0)" for name in var_length_cols]
    return expr(" + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths]))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema fits within the broadcast limit.

    This triggers a Spark job, so pass a materialized DataFrame.
    """
    (size,) = df.agg(F.sum(row_size_bytes(df))).first()
    return (size or 0) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit; otherwise leave it for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join potentially skewed `facts` to a `dimension` with one row per key.

    A small dimension is broadcast. Otherwise hot keys are detected with a fixed-size sketch, their
    fact rows are salted across all shuffle partitions, and only their dimension rows are
    replicated. Fact rows with a null key never match and are also salted.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_key, "left")

    hot_keys = find_heavy_hitters(
        facts, join_key, _HOT_KEY_SHARE, _HOT_KEY_SHARE / 2
    ).collect()
    is_hot = col(join_key).isNull() | col(join_key).isin([row.item for row in hot_keys])
    num_salts = when(is_hot, shuffle_partitions(facts.sparkSession)).otherwise(1)
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [join_key, "_salt"], "left").drop(
        "_salt"
    )


def skew_safe_semi_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `facts` to `keys`, a single column of distinct values, handling key skew."""
    return _flag_matching_keys(facts, keys).filter("_listed").select(*facts.columns)


def skew_safe_anti_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `facts` to `keys`, a single column of distinct values, handling key skew."""
    return (
        _flag_matching_keys(facts, keys)
        .filter(col("_listed").isNull())
        .select(*facts.columns)
    )


def _flag_matching_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    (join_key,) = keys.columns
    return lookup(facts, keys.withColumn("_listed", lit(True)), join_key)
