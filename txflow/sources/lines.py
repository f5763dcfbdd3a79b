"""Read text files as rows of `file_name`, `line_no` and `line_text`.

A feed is either a folder of UTF-8 text files or its archive: a Parquet table named
``*.parquet`` with the same columns. File names uniquely identify files within a feed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    monotonically_increasing_id,
    raise_error,
    when,
)

from txflow.functions.text import percent_decode
from txflow.operators.joins import broadcast_if_small, skew_safe_anti_join
from txflow.sources.tables import DEFAULT_FILES_PER_BATCH, is_parquet, watch_folder
from txflow.storage.filesystem import literal_path
from txflow.storage.workspace import materialize

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

_SPLIT_KEY = ["file_name", "split_start"]
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class LandingFolder:
    """A folder monitored for new text files. Files must be added by an atomic rename."""

    path: str
    max_files_per_batch: int = DEFAULT_FILES_PER_BATCH

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream `line_text`, `file_path` and `landed_at` from existing and new files.

        `landed_at` is the file's modification time in the session time zone.
        """
        lines_df = watch_folder(spark, self.max_files_per_batch).text(self.path)
        return lines_df.select(
            col("value").alias("line_text"), *_landing_metadata_columns()
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List `file_path` and `landed_at` for existing non-empty files without opening them."""
        files_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return files_df.filter("length > 0").select(*_landing_metadata_columns())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of a feed, numbered from 1 within each file."""
    if is_parquet(path):
        return spark.read.parquet(path).select("file_name", "line_no", "line_text")
    return _with_line_numbers(spark.read.text(path))


def read_line_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read only `line_text`, avoiding the extra pass needed for line numbers."""
    if is_parquet(path):
        return spark.read.parquet(path).select("line_text")
    return spark.read.text(path).select(col("value").alias("line_text"))


def read_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct `file_name` values of a feed without opening any text files."""
    files_df = (
        spark.read.parquet(path) if is_parquet(path) else _list_files(spark, path)
    )
    return files_df.select("file_name").distinct()


def read_new_lines(
    spark: SparkSession, path: str, known_files_df: DataFrame
) -> DataFrame:
    """Read lines from files whose `file_name` is not in `known_files_df`, which must be distinct.

    Known text files are never opened, so cost scales with the new files, not the whole folder.
    """
    if is_parquet(path):
        return skew_safe_anti_join(read_lines(spark, path), known_files_df)
    new_files = (
        _list_files(spark, path)
        .join(known_files_df, "file_name", "left_anti")
        .collect()
    )
    return _with_line_numbers(
        spark.read.text([literal_path(file.path) for file in new_files])
    )


def _landing_metadata_columns() -> list[Column]:
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return [
        col("_metadata.file_path").alias("file_path"),
        modified_at.alias("landed_at"),
    ]


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", _file_name())


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add line numbers without reading each file in a single task or shuffling the text.

    Lines within an input split get consecutive IDs. A first pass counts the lines per split to
    find each split's starting line number; the remaining numbers are derived from ID offsets.

    Both passes must use identical splits, but Spark derives the split size from the available
    cores. The minimum partition count is therefore pinned for the session, so that splits stay
    stable when executors are added or removed.
    """
    spark = text_df.sparkSession
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    lines_df = text_df.select(
        _file_name(),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("line_text"),
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_KEY, "uri")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
        .withColumn("first_line_no", cumulative_lines - col("size") + 1),
        "splits",
    )
    _require_distinct_names(splits_df)
    offset = col("id") - col("first_id")
    line_no = when(
        offset.between(0, col("size") - 1), col("first_line_no") + offset
    ).otherwise(
        raise_error(
            "a file or a spark.sql.files setting changed while lines were numbered"
        )
    )
    return lines_df.join(
        broadcast_if_small(splits_df.drop("uri")), _SPLIT_KEY, "left"
    ).select("file_name", line_no.alias("line_no"), "line_text")


def _require_distinct_names(splits_df: DataFrame) -> None:
    name_counts_df = splits_df.groupBy("file_name").agg(
        count_distinct("uri").alias("files")
    )
    for name, count in name_counts_df.filter("files > 1").take(1):
        raise ValueError(f"{count} input files are named {name}")


def _file_name() -> Column:
    return percent_decode(col("_metadata.file_name")).alias("file_name")
