"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from txflow.operators.joins import broadcast_if_small, null_safe_join
from txflow.storage.workspace import materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the `running` sum of `value_col` ordered by `order_col`, and the group's `total`.

    Rows must be unique on `group_cols` and `order_col`. A plain window would sort a whole group in
    one task. Instead, rows are range-partitioned into evenly sized partitions, and each
    partition's running sum is offset by the total of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "slices")
    group_window = Window.partitionBy(*group_cols)
    offsets_df = materialized_df.groupBy(*group_cols, "_slice").agg(
        (
            F.sum(F.sum(value_col)).over(group_window.orderBy("_slice"))
            - F.sum(value_col)
        ).alias("_before"),
        F.sum(F.sum(value_col)).over(group_window).alias("total"),
    )
    offsets_df = broadcast_if_small(materialize(offsets_df, "slice-totals"))
    local_running_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(order_col)
    )
    return (
        null_safe_join(materialized_df, offsets_df, [*group_cols, "_slice"])
        .withColumn("running", col("_before") + local_running_sum)
        .drop("_slice", "_before")
    )
