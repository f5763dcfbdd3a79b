"""Text reports on the `documents` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.text import characters
from txflow.plans.text.words import WordSketch, top_words
from txflow.sources.tables import read_table, read_table_repartitioned
from txflow.storage.workspace import make_work_folder


def char_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character across all documents."""
    return characters.char_counts(read_table(spark, data_dir, "documents"))


def top_chars(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent characters across all documents."""
    return characters.top_chars(char_counts(spark, data_dir), count)


def top_chars_per_document(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most frequent characters in each document."""
    return characters.top_chars_per_document(
        read_table_repartitioned(spark, data_dir, "documents"), count
    )


def top_words_by_language(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most frequent words per language, with their relative frequency."""
    return top_words(
        read_table_repartitioned(spark, data_dir, "documents"), "lang", count
    )


def word_frequency_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a word sketch of the documents and query it for the words in the `benchmark` table."""
    sketch = WordSketch(spark, make_work_folder(spark, "word-sketch"))
    sketch.build(read_table_repartitioned(spark, data_dir, "documents"))
    return sketch.look_up(read_table(spark, data_dir, "benchmark"))
