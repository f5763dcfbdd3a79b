"""Top-N per group and global row numbering, without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from txflow.storage.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id holds the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_MIN_CUTOFF_ERROR = 1e-5


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Each task shuffles at most `n` rows per group, so a skewed group costs no more than any other.
    Spark applies this optimization itself up to a configured threshold; above it, each group is
    first limited within each input partition.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        tagged_df = df.withColumn("_share", spark_partition_id())
        df = _limit_per_group(tagged_df, [*group_cols, "_share"], order_by, n).drop(
            "_share", "_place"
        )
    return _limit_per_group(df, group_cols, order_by, n).withColumnRenamed(
        "_place", "place"
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Each task shuffles only one row per group."""
    return _limit_per_group(df, group_cols, order_by, 1).drop("_place")


def with_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add `place`, a consecutive 1-based row number in the global sort order.

    Rows are sorted into range partitions, and each partition's row indexes are offset by the
    number of preceding rows; only one count per partition is collected. Ties are broken by input
    partition, which lets rows with equal sort keys spread over many partitions.
    """
    indexed_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            (monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)).alias("_index"),
        ),
        "sorted",
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    row_number = get(offset_array, "_range") + col("_index")
    return indexed_df.select(row_number.alias("place"), *df.columns)


def bottom_n_rows(df: DataFrame, order_col: str, n: int, total_rows: int) -> DataFrame:
    """Return the `n` of `total_rows` rows with the lowest numeric `order_col`.

    Rows are numbered from 1 in `place`. ``orderBy().limit()`` would merge `n` rows from every
    partition in one task. Instead, an approximate quantile, padded to cover its own error, filters
    out the rows that cannot qualify, and the rest are numbered in parallel.
    """
    relative_error = max(n / max(total_rows, 1) / 4, _MIN_CUTOFF_ERROR)
    quantile = n / max(total_rows, 1) + 2 * relative_error
    if quantile < 1:
        (cutoff,) = df.approxQuantile(order_col, [quantile], relative_error)
        df = df.filter(col(order_col) <= cutoff)
    return with_global_row_number(df, [order_col]).filter(col("place") <= n)


def _limit_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n)
