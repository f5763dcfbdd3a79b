"""Per-file load audits, previews, and line and character counts."""

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from txflow.functions.numbers import sum_or_zero
from txflow.functions.text import percent_decode
from txflow.operators.ranking import top_per_group
from txflow.records import is_accepted
from txflow.storage import filesystem

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "found": "bool",
        "line_count": "int64",
        "char_count": "int64",
    }
)


def build_load_audit(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Count the accepted, header and rejected lines of each file."""
    is_rejected = col("reason") != "header"
    return parsed_df.groupBy(lit(feed).alias("feed"), "file_name").agg(
        count("*").alias("line_count"),
        count_if(is_accepted()).alias("accepted"),
        count_if(col("reason") == "header").alias("headers"),
        count_if(is_rejected).alias("rejected"),
        F.min(when(is_rejected, col("line_no"))).alias("first_rejected_line"),
    )


def preview_files(lines_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` lines of each file, by line number."""
    preview_df = top_per_group(lines_df, ["file_name"], ["line_no"], n)
    return preview_df.select("file_name", "place", "line_no", "line_text")


def count_characters(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Count lines and characters per distinct path: a UTF-8 text file or a directory tree.

    Line terminators and byte order marks are excluded, and large files are read in parallel. A
    path that cannot be read is never reported as empty and does not fail the others: its counts
    are null, and `found` distinguishes missing from unreadable. Spark cannot read files whose name
    starts with ``_`` or ``.``; within a directory they are treated as marker files and skipped.
    """
    locations = {
        path: (
            filesystem.qualify_path(spark, path)
            if filesystem.exists(spark, path)
            else None
        )
        for path in paths
    }
    counts = dict(
        _count_readable_locations(spark, sorted(set(filter(None, locations.values()))))
    )
    rows = [
        dict(
            zip(
                _COUNTS_SCHEMA.names,
                (path, location is not None, *counts.get(location, ())),
            )
        )
        for path, location in locations.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _COUNTS_SCHEMA))


def _count_readable_locations(
    spark: SparkSession, locations: list[str]
) -> Iterator[tuple[str, tuple]]:
    """Yield counts per location from one job, bisecting on read failures to isolate bad files."""
    try:
        totals = _totals_by_location(spark, locations).collect()
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(locations) == 1:
            logger.warning("cannot read %s", locations[0])
            return
        yield from _count_readable_locations(spark, locations[::2])
        yield from _count_readable_locations(spark, locations[1::2])
        return
    for location, line_count, char_count in totals:
        if line_count or filesystem.size_in_bytes(spark, location) == 0:
            yield location, (line_count, char_count)


def _totals_by_location(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Sum counts per location. A file counts toward its own path and every ancestor directory."""
    char_count = length(replace(col("value"), lit("\ufeff")))
    file_counts_df = (
        spark.read.text(
            list(map(filesystem.literal_path, locations)), recursiveFileLookup=True
        )
        .groupBy(col("_metadata.file_path").alias("uri"))
        .agg(count("*").alias("lines"), F.sum(char_count).alias("characters"))
        .withColumn(
            "steps", split(_normalize_file_uri(percent_decode(col("uri"))), "/")
        )
    )
    path_prefixes = expr(
        "transform(steps, (step, n) -> array_join(slice(steps, 1, n + 1), '/'))"
    )
    return (
        spark.createDataFrame(pa.table({"location": pa.array(locations, pa.string())}))
        .withColumn("spelled", _normalize_file_uri(col("location")))
        .join(
            file_counts_df.withColumn("spelled", explode(path_prefixes)),
            "spelled",
            "left",
        )
        .groupBy("location")
        .agg(sum_or_zero("lines"), sum_or_zero("characters"))
    )


def _normalize_file_uri(uri: Column) -> Column:
    """Normalize ``file:///a`` to ``file:/a``."""
    return regexp_replace(uri, r"\A([^:/]+):/+", "$1:/")
