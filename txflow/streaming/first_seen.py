"""Skew-tolerant deduplication for streams in which a row may have any number of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Needs ``update`` mode.

    A streaming ``dropDuplicates`` shuffles every duplicate to the task holding the row's state,
    whereas an aggregation combines duplicates before the shuffle. This one tracks each row's first
    and last batch timestamp, which Spark checkpoints with the offsets. A row is new if and only if
    the two are equal.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
