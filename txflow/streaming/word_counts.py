"""Running word counts over a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from txflow.plans.text.words import explode_words
from txflow.storage.keyed import KeyedTable
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query
from txflow.streaming.sinks import make_table_sink


def start(
    text_df: DataFrame, output: str, schedule: TriggerConfig = CONTINUOUSLY
) -> StreamingQuery:
    """Count the words in the `text` column of a streaming DataFrame.

    Each micro-batch publishes its updated counts as a new version of ``<output>/counts``.
    """
    counts_df = (
        explode_words(text_df).groupBy("word").agg(count("*").alias("occurrences"))
    )
    table = _counts(text_df.sparkSession, output)
    return start_query(counts_df, make_table_sink(table), output, schedule, "update")


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published count for each word."""
    return _counts(spark, output).read()


def _counts(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/counts", "word string, occurrences bigint", ["word"]
    )
