"""Versioned Parquet output tables with atomic commits.

Each write is staged in a hidden folder and then renamed to ``<table>/v<number>``, so readers never
see partial data and a failed write leaves the table unchanged. Existing data is never overwritten
or deleted. Streaming jobs use the micro-batch ID as the version number, which makes replays
idempotent. Like a streaming checkpoint, a table requires a file system with atomic renames and
supports one writer at a time. An empty marker file in its folder records the table type.
"""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from txflow.storage import filesystem
from txflow.storage.workspace import cached

logger = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})")
_TABLE_TYPES = ("snapshot", "append", "keyed")
_BASE_MARKER = "_base"


class VersionedTable:
    """Base class for output tables with a path, a DDL schema and numbered versions.

    With `partition_by`, each version is partitioned by those columns to allow partition pruning.
    """

    kind: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._fields = StructType.fromDDL(schema).fields
        self.columns = [field.name for field in self._fields]

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return _list_versions(self.spark, self.path)

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        return max(self.versions(), default=-1) + 1

    def has_version(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return filesystem.exists(self.spark, self.version_path(version))

    def version_path(self, version: int) -> str:
        """Return the folder path for `version`."""
        return f"{self.path}/v{version:010d}"

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit `rows` as `version` (default: the next one). No-op if that version exists."""
        version = self.next_version() if version is None else version
        self._commit(self._conform(rows), self.version_path(version))

    def start_from(self, base_df: DataFrame) -> None:
        """Seed the table with `base_df` as version 0. No-op if it was already seeded.

        Raises `FileExistsError` if the table has versions but was never seeded, since `base_df`
        would otherwise be silently ignored.
        """
        marker_path = f"{self.path}/{_BASE_MARKER}"
        if self.next_version() == 0:
            self.write(base_df, 0)
            filesystem.touch(self.spark, marker_path)
        elif not filesystem.exists(self.spark, marker_path):
            raise FileExistsError(
                f"{self.path} already has rows, so it cannot start from others"
            )

    def read_version(self, version: int) -> DataFrame:
        """Read a single version. The result is empty if `version` is negative."""
        return self._read_versions([version] if version >= 0 else [])

    def _conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        ]
        return rows.selectExpr(*casts, *extra_exprs)

    def _commit(self, rows: DataFrame, target_path: str) -> None:
        if not filesystem.exists(self.spark, target_path):
            self._claim_folder()
            staging_path = filesystem.pending_path(self.path)
            rows.write.parquet(staging_path, partitionBy=list(self.partition_by))
            filesystem.publish(self.spark, staging_path, target_path)
            logger.info("wrote %s", target_path)

    def _claim_folder(self) -> None:
        marker_path = f"{self.path}/_{self.kind}"
        if not filesystem.exists(self.spark, marker_path):
            if existing_type := get_table_type(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} is a table of kind {existing_type}, not {self.kind}"
                )
            filesystem.touch(self.spark, marker_path)

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        return self._scan_patterns(
            [filesystem.literal_path(folder) for folder in folders], schema
        )

    def _scan_patterns(self, patterns: Sequence[str], schema: str) -> DataFrame:
        # Without this option, partition discovery fails across multiple version folders.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*patterns)
        return df if patterns else df.limit(0)

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(
            [self.version_path(version) for version in versions], self.schema
        )


class SnapshotTable(VersionedTable):
    """A table where each version is a full snapshot, so batch reruns do not duplicate rows."""

    kind = "snapshot"

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read_versions(self.versions()[-1:])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new snapshot and read it back."""
        self.write(rows)
        return self.read()


class AppendTable(VersionedTable):
    """An append-only table where each version adds rows."""

    kind = "append"

    def read(self) -> DataFrame:
        """Read the rows from all versions."""
        # Use a single glob pattern, since there may be one folder per micro-batch.
        patterns = (
            [f"{filesystem.literal_path(self.path)}/v[0-9]*"] if self.versions() else []
        )
        return self._scan_patterns(patterns, self.schema)


def get_table_type(spark: SparkSession, path: str) -> str | None:
    """Return the type of the output table at `path`, or None if there is no table."""
    return next(
        (
            table_type
            for table_type in _TABLE_TYPES
            if filesystem.exists(spark, f"{path}/_{table_type}")
        ),
        None,
    )


def read_output(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the current rows of table `name` from any job's output folder.

    `path` may also point directly to the table folder or to plain Parquet data.
    """
    for folder in (f"{path}/{name}", path):
        table_type = get_table_type(spark, folder)
        escaped_path = filesystem.literal_path(folder)
        if table_type == "snapshot":
            return spark.read.parquet(
                f"{escaped_path}/v{max(_list_versions(spark, folder), default=0):010d}"
            )
        if table_type == "append":
            return spark.read.option("ignoreInvalidPartitionPaths", True).parquet(
                f"{escaped_path}/v*"
            )
        if table_type == "keyed":
            raise ValueError(f"{folder} is a keyed table; export it first")
    return spark.read.parquet(path)


def write_routed(rows: DataFrame, routes: Mapping[SnapshotTable, Column]) -> None:
    """Write a snapshot to each table, routing each row to the first table whose condition matches.

    The input is read and parsed once, then cached until all tables are written. Each cached row
    keeps only the values that its target table needs.
    """
    tables = list(routes)
    routes_by_column: dict[str, list[str]] = {}
    for route_id, table in enumerate(tables):
        for name in table.columns:
            routes_by_column.setdefault(name, []).append(str(route_id))

    route = coalesce(
        *[when(routes[table], route_id) for route_id, table in enumerate(tables)]
    )
    column_exprs = [
        f"if(route IN ({', '.join(routes_by_column[name])}), {name}, NULL) AS {name}"
        for name in routes_by_column
    ]
    with cached(
        rows.withColumn("route", route).selectExpr("route", *column_exprs)
    ) as routed_df:
        for route_id, table in enumerate(tables):
            table.write(routed_df.filter(col("route") == route_id))


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION_FOLDER_PATTERN.fullmatch, filesystem.list_names(spark, path))
    return [int(match[1]) for match in matches if match]
