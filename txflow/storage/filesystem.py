"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if the folder does not exist.

    Names are fetched from the JVM as one string, since individual calls cost a millisecond each.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rsplit("/", 1)[-1] for path in joined_paths.split("\0") if path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total recursive size of a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if the file does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def pending_path(folder: str) -> str:
    """Return a unique staging path under `folder`, hidden from batch and streaming readers."""
    return f"{folder}/_pending-{uuid.uuid4().hex}"


def publish(spark: SparkSession, pending: str, target: str) -> None:
    """Commit a fully written staging folder to `target` with a single rename."""
    fs, source = resolve_hadoop_path(spark, pending)
    _, destination = resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} was written by another job in the meantime")
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not rename {pending} to {target}")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
