"""Merge-on-read output tables with one row per key, supporting upserts and deletes.

Parquet files are immutable, so each version stores only the rows that it inserts, updates or
deletes, and reads return the latest row per key. Write cost therefore scales with the size of
the change rather than the size of the table.
"""

import re
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from txflow.operators.joins import row_size_bytes, null_safe_join_condition
from txflow.operators.ranking import first_per_group
from txflow.settings import broadcast_limit
from txflow.storage import filesystem
from txflow.storage.tables import VersionedTable

DELETED = "_deleted"

_FOLDER_PATTERN = re.compile(r"v(\d{10})(?:-(\d{10}))?")
_VERSION = "_version"
_MAX_VERSIONS = 10**10


class _VersionFolder(NamedTuple):
    """A folder of changes from versions `first` through `last`, with at most one row per key."""

    first: int
    last: int
    path: str


class LookupKeys:
    """Lookup keys whose size and min/max bounds are computed once and reused across lookups.

    `rows` must be a cached DataFrame of some or all key columns, with no nulls.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def matching(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of `stored_df` that match one of the lookup keys."""
        range_filter, can_broadcast = self._extent
        keys_df = broadcast(self.rows) if can_broadcast else self.rows
        return stored_df.filter(range_filter).join(
            keys_df, keys_df.columns, "left_semi"
        )

    @cached_property
    def _extent(self) -> tuple[Column, bool]:
        keys_df = self.rows
        # Collect the bounds as strings to avoid time zone conversion through Python datetimes.
        bounds_exprs = [
            f"CAST(array(min({name}), max({name})) AS array<string>)"
            for name in keys_df.columns
        ]
        size_bytes, *key_ranges = keys_df.agg(
            F.sum(row_size_bytes(keys_df)), *map(expr, bounds_exprs)
        ).first()
        range_filters = [
            col(field.name).between(
                *[lit(bound).cast(field.dataType) for bound in bounds]
            )
            for field, bounds in zip(keys_df.schema, key_ranges)
        ]
        return reduce(and_, range_filters), (size_bytes or 0) <= broadcast_limit(
            keys_df.sparkSession
        )


class KeyedTable(VersionedTable):
    """A table with one row per key, where null is a valid key value.

    To keep reads fast, every `merge_width` versions are compacted into ``v<first>-<last>``, and
    every `merge_width` compacted folders are compacted in turn. Over a million micro-batches, a
    row is rewritten only six times and a reader opens at most a few dozen folders. Versions are
    contiguous, so folders can be located by name without listing the table.

    For each key, the row with the highest `precedence` values wins, with ties going to the
    latest version.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge_width: int = 8,
        precedence: Sequence[str] = (),
    ):
        if merge_width < 2:
            raise ValueError("merge_width must be at least 2")
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.merge_width = merge_width
        self.precedence = list(precedence)
        self._stored_schema = f"{schema}, {DELETED} boolean, {_VERSION} bigint"

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        return max((folder.last + 1 for folder in self._current()), default=0)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` and delete the rows in `deleted`. Keys must be unique across both.

        Deletes can also be passed in `rows`, flagged by a ``_deleted`` column.
        """
        version = self.next_version() if version is None else version
        if (
            version
            and not self.has_version(version - 1)
            and not self.has_version(version)
        ):
            raise ValueError(f"version {version} would leave a gap in {self.path}")
        changes_df = self._mark(
            rows, version, deleted=DELETED if DELETED in rows.columns else False
        )
        if deleted is not None:
            changes_df = changes_df.union(self._mark(deleted, version, deleted=True))
        self._commit(changes_df, self.version_path(version))
        self._merge_up_to(version)

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Replace all rows that match `condition` with `rows` in a single version."""
        existing_df = self.read().filter(condition)
        self.write(
            rows,
            deleted=existing_df.join(
                rows, null_safe_join_condition(existing_df, rows, self.key), "left_anti"
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state just prior to version `before`."""
        folders = self._current(before)
        df = self._changes(folders[:1])
        if len(folders) > 1:
            updates_df = self._changes(folders[1:])
            join_condition = null_safe_join_condition(df, updates_df, self.key)
            unchanged_df = df.join(updates_df, join_condition, "left_anti")
            if self.precedence:
                with_precedence_df = df.dropna("all", subset=self.precedence)
                updates_df = updates_df.union(
                    with_precedence_df.join(updates_df, join_condition, "left_semi")
                )
            needs_dedup = len(folders) > 2 or self.precedence
            df = unchanged_df.union(
                self._latest(updates_df) if needs_dedup else updates_df
            )
        return self._present(df)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows upserted by a single version."""
        return self._present(
            self._scan([self.version_path(version)], self._stored_schema)
        )

    def lookup(
        self,
        keys: DataFrame | LookupKeys,
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the rows that match `keys`, given as `LookupKeys` or a DataFrame it accepts.

        Rows are filtered at scan time, before versions are merged. Predicate pushdown skips
        Parquet data outside the key range, and if the keys are small enough to broadcast, only
        matching rows are shuffled. `where` filters the scan further; once it is true for a row,
        it must be true for all later versions of that row.
        """
        folders = self._current(before)
        df = self._changes(folders)
        if where is not None:
            df = df.filter(where)
        if folders:
            df = (keys if isinstance(keys, LookupKeys) else LookupKeys(keys)).matching(
                df
            )
        return self._present(self._latest(df) if len(folders) > 1 else df)

    def _current(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the fewest folders that cover all versions below `before`, oldest first."""
        end = _MAX_VERSIONS if before is None else before
        folders: list[_VersionFolder] = []
        while folder := self._widest_from(folders[-1].last + 1 if folders else 0, end):
            folders.append(folder)
        return folders

    def _widest_from(self, first: int, end: int) -> _VersionFolder | None:
        candidates, width = [], 1
        while first % width == 0 and first + width <= end:
            candidates.insert(0, self._folder(first, first + width - 1))
            width *= self.merge_width
        return next(
            (f for f in candidates if filesystem.exists(self.spark, f.path)), None
        )

    def _folder(self, first: int, last: int) -> _VersionFolder:
        suffix = f"-{last:010d}" if last > first else ""
        return _VersionFolder(first, last, self.version_path(first) + suffix)

    def _merge_up_to(self, last: int) -> None:
        width = 1
        while (last + 1) % (width * self.merge_width) == 0:
            width *= self.merge_width
        if width == 1:
            return
        first = last + 1 - width
        folders = self._current(before=last + 1)
        compacted_df = self._latest(
            self._changes([f for f in folders if f.first >= first])
        )
        if first == 0:
            compacted_df = compacted_df.filter(~col(DELETED))
        # Sorting gives each file a narrow key range, which enables data skipping in lookups.
        self._commit(compacted_df.orderBy(*self.key), self._folder(first, last).path)

    def _changes(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        return self._scan([folder.path for folder in folders], self._stored_schema)

    def _mark(self, rows: DataFrame, version: int, deleted: bool | str) -> DataFrame:
        return self._conform(
            rows, f"{deleted} AS {DELETED}", f"{version}L AS {_VERSION}"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(
            rows, self.key, [*map(desc, self.precedence), desc(_VERSION)]
        )

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"NOT {DELETED}").selectExpr(*self.columns)


def list_superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the folders of a keyed table that new readers and restarted jobs no longer need.

    A restart may replay the latest version, so the folders it read and wrote must be retained.
    """
    folders = _list_version_folders(spark, table_path)
    latest_version = max((folder.last for folder in folders), default=0)
    retained_folders = set(_select_covering_folders(folders, before=latest_version))
    return [
        folder.path
        for folder in folders
        if folder.last < latest_version and folder not in retained_folders
    ]


def _list_version_folders(spark: SparkSession, path: str) -> list[_VersionFolder]:
    matches = filter(
        None, map(_FOLDER_PATTERN.fullmatch, filesystem.list_names(spark, path))
    )
    return [
        _VersionFolder(int(m[1]), int(m[2] or m[1]), f"{path}/{m[0]}") for m in matches
    ]


def _select_covering_folders(
    folders: Sequence[_VersionFolder], before: int
) -> list[_VersionFolder]:
    """Select the fewest folders that cover all versions below `before`, oldest first."""
    selected: list[_VersionFolder] = []
    for folder in sorted(folders, key=lambda folder: (folder.first, -folder.last)):
        is_covered = selected and folder.first <= selected[-1].last
        if not is_covered and folder.last < before:
            selected.append(folder)
    return selected
