"""Word frequencies. Map-side partial aggregation prevents skew from common words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, lit, lower, regexp_extract

from txflow.functions.text import line_tokens, words
from txflow.operators.count_min import COUNTER_SCHEMA, CountMin, sketch_totals
from txflow.operators.joins import null_safe_join
from txflow.operators.ranking import top_per_group
from txflow.storage.tables import SnapshotTable
from txflow.storage.workspace import materialize

DEFAULT_SKETCH_ERROR = 0.0001


def explode_words(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode the `text` column into one row per lowercased `word`, retaining `keep_columns`."""
    return _explode_lowercase_tokens(texts, words(col("text")), keep_columns)


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count tokens in text files and write one ``(word,count)`` line each to a new directory.

    Empty lines and lines with a separator before their first word count towards the empty token.
    Returns the counts read back from `output_path`.
    """
    lines = spark.read.text(input_path)
    counts = (
        _explode_lowercase_tokens(lines, line_tokens(col("value")))
        .groupBy("word")
        .count()
    )
    line = concat(lit("("), "word", lit(","), col("count").cast("string"), lit(")"))
    counts.select(line).write.text(output_path)
    return read_counts(spark, output_path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse `count_words_in_files` output into `word`, `occurrences` and `output_line` columns."""
    word, count = (
        regexp_extract("value", r"\((\w*),(\d+)\)", group) for group in (1, 2)
    )
    return spark.read.text(path).select(
        word.alias("word"),
        count.cast("bigint").alias("occurrences"),
        col("value").alias("output_line"),
    )


def top_words(texts: DataFrame, group_key: str, count: int = 20) -> DataFrame:
    """Return the most frequent words per group, with their relative frequency in the group."""
    counts = explode_words(texts, group_key).groupBy(group_key, "word").count()
    counts = materialize(
        counts.withColumnRenamed("count", "occurrences"), "word-counts"
    )
    totals = counts.groupBy(group_key).agg(F.sum("occurrences").alias("total"))
    ranked = top_per_group(counts, [group_key], [desc("occurrences"), "word"], count)
    share = (col("occurrences") / col("total")).alias("word_share")
    return null_safe_join(ranked, totals, [group_key]).select(
        group_key, "place", "word", "occurrences", share
    )


class WordSketch:
    """A stored Count-Min sketch of a corpus's word counts, far smaller than its vocabulary."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = SnapshotTable(spark, f"{base_dir}/word_sketch", COUNTER_SCHEMA)

    def build(self, texts: DataFrame, max_error: float = DEFAULT_SKETCH_ERROR) -> None:
        """Build and write a sketch of all words in `texts`. Its size depends only on `max_error`."""
        counts = explode_words(texts).groupBy("word").count()
        self.table.write(CountMin.for_error(max_error).build(counts, ["word"]))

    def look_up(self, texts: DataFrame) -> DataFrame:
        """Estimate how often each distinct word in `texts` occurs in the sketched corpus."""
        counters = self.table.read()
        count_min = CountMin.of(counters) or CountMin.for_error(DEFAULT_SKETCH_ERROR)
        return count_min.estimate(counters, explode_words(texts), ["word"]).select(
            "word",
            col("estimate").alias("estimated_occurrences"),
            sketch_totals(counters).scalar().alias("total_words"),
        )


def _explode_lowercase_tokens(
    df: DataFrame, tokens: Column, keep_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Explode tokens, then lowercase them: some non-ASCII letters (U+212A) lowercase to ASCII."""
    return df.select(*keep_columns, explode(tokens).alias("word")).withColumn(
        "word", lower("word")
    )
