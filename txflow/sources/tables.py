"""Readers for Parquet input tables and streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from txflow.storage import filesystem

DEFAULT_FILES_PER_BATCH = 1000

_MIN_PARTITION_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if most cores would be idle.

    Parquet row groups are not splittable, so a small table may be read by very few tasks.
    Other tables are returned unchanged, without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    return _repartition_for_parallelism(df, df, table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, repartitioned as in `read_table_repartitioned`."""
    path = table_path(data_dir, name)
    static_df = read_table(spark, data_dir, name)
    stream_df = (
        watch_folder(spark, DEFAULT_FILES_PER_BATCH)
        .schema(static_df.schema)
        .parquet(path)
    )
    return _repartition_for_parallelism(stream_df, static_df, path)


def watch_folder(spark: SparkSession, max_files_per_batch: int) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads the oldest first.

    By default Spark ignores files more than a week older than the newest one, which would
    silently drop late-arriving files that keep their original modification time.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge="36500d",
    )


def _repartition_for_parallelism(
    df: DataFrame, static_df: DataFrame, path: str
) -> DataFrame:
    num_cores = static_df.sparkSession.sparkContext.defaultParallelism
    # Take the length of the JVM array directly to avoid transferring file names to Python.
    if len(static_df._jdf.inputFiles()) >= num_cores / 2:
        return df
    size_bytes = filesystem.size_in_bytes(static_df.sparkSession, path)
    if not _MIN_PARTITION_BYTES <= size_bytes < num_cores * _ROW_GROUP_BYTES:
        return df
    if static_df.select(spark_partition_id()).distinct().count() >= num_cores / 2:
        return df
    return df.repartition(min(num_cores, 2 * size_bytes // _MIN_PARTITION_BYTES))
