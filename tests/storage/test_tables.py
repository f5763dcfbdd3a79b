"""Tests for output tables: atomic versioned writes, replays, failed writes and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_rows, physical_plan
from txflow.storage import filesystem
from txflow.storage.keyed import KeyedTable, list_superseded_folders
from txflow.storage.tables import AppendTable, SnapshotTable, read_output, write_routed
from txflow.storage.workspace import materialize

SCHEMA = "key int, value string"


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(list(rows), SCHEMA)


def test_snapshot_table_overwrites_and_append_table_appends(spark, frame, tmp_path):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/snapshot[1]", SCHEMA)
    append_table = AppendTable(spark, f"{tmp_path}/log[1]", SCHEMA)
    for table in (snapshot_table, append_table):
        assert_rows(table.read(), [])
        table.write(frame([(1, "a")]))
        table.write(frame([(2, "b")]))
        table.write(frame([(3, "replayed")]), version=1)

    assert_rows(snapshot_table.read(), [(2, "b")])
    assert_rows(append_table.read(), [(1, "a"), (2, "b")])


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(frame([(1, "a")]))
    failing_expr = when(col("key") == 2, raise_error("executor lost")).otherwise("new")
    with pytest.raises(Exception, match="executor lost"):
        table.write(frame([(1, "b"), (2, "b")]).withColumn("value", failing_expr))

    assert table.versions() == [0]
    assert_rows(table.read(), [(1, "a")])


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_width=2)
    rng = random.Random(5)
    states = [{}]
    for version in range(7):
        keys = rng.sample([None, *range(12)], 7)
        upserts, deletions = dict.fromkeys(keys[:5], f"v{version}"), dict.fromkeys(
            keys[5:]
        )
        table.write(frame(upserts.items()), deleted=frame(deletions.items()))
        states.append(
            {k: v for k, v in (states[-1] | upserts).items() if k not in deletions}
        )

    assert sorted(versions_in(folder) for folder in tmp_path.glob("v*-*")) == [
        "0-1",
        "0-3",
        "4-5",
    ]
    lookup_keys = spark.createDataFrame([(3,), (5,), (9,)], "key int")
    for version, state in enumerate(states):
        assert_rows(table.read(before=version), state.items())
        expected = [row for row in state.items() if row[0] in (3, 5, 9)]
        assert_rows(table.lookup(lookup_keys, version), expected)


def test_reads_and_replays_do_not_use_superseded_folders(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_width=2)
    for version in range(6):
        table.write(frame([(version, "a")]))

    superseded = sorted(map(versions_in, list_superseded_folders(spark, table.path)))
    assert superseded == ["0", "0-1", "1", "2", "3"]
    for df in (table.read(), table.read(before=5), table.read_version(5)):
        assert all(
            versions_in(Path(file).parent) not in superseded for file in df.inputFiles()
        )


def versions_in(folder):
    return "-".join(str(int(version)) for version in Path(folder).name[1:].split("-"))


def test_partition_pruning_applies_across_versions(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    for rows in ([(1, "a"), (2, None)], [], [(3, "a"), (4, "b")]):
        table.write(frame(rows))

    assert_rows(table.read(), [(1, "a"), (2, None), (3, "a"), (4, "b")])
    assert_rows(table.read_version(1), [])
    assert "PartitionFilters: [isnotnull(value" in physical_plan(
        table.read().filter("value = 'b'")
    )


def test_write_routed_sends_each_row_to_first_matching_table(spark, frame, tmp_path):
    low = SnapshotTable(spark, f"{tmp_path}/low", "key int")
    other = SnapshotTable(spark, f"{tmp_path}/other", SCHEMA)
    unused = SnapshotTable(spark, f"{tmp_path}/unused", SCHEMA)
    unused.write(frame([(0, "from an earlier run")]))
    routes = {low: col("key") < 2, other: col("key") < 3, unused: lit(False)}
    write_routed(frame([(1, "a"), (2, "b"), (3, "c"), (None, "d")]), routes)

    assert_rows(low.read(), [(1,)])
    assert_rows(other.read(), [(2, "b")])
    assert_rows(unused.read(), [])
    assert spark.read.parquet(low.version_path(0)).columns == ["key"]


def test_table_type_is_detected_on_read_and_enforced_on_write(spark, frame, tmp_path):
    for table_cls in (SnapshotTable, AppendTable):
        for key in (1, 2):
            table_cls(spark, f"{tmp_path}/{table_cls.kind}", SCHEMA).write(
                frame([(key, "a")])
            )

    assert_rows(read_output(spark, str(tmp_path), "snapshot"), [(2, "a")])
    assert_rows(
        read_output(spark, f"{tmp_path}/append", "append"), [(1, "a"), (2, "a")]
    )
    with pytest.raises(FileExistsError, match="kind snapshot"):
        AppendTable(spark, f"{tmp_path}/snapshot", SCHEMA).write(frame([]))


def test_initial_load_is_idempotent_and_must_precede_other_writes(
    spark, frame, tmp_path
):
    seeded, unseeded = (
        AppendTable(spark, f"{tmp_path}/{name}", SCHEMA) for name in ("based", "late")
    )
    seeded.start_from(frame([(1, "base")]))
    for table in (seeded, unseeded):
        table.write(frame([(2, "added")]))
    seeded.start_from(frame([(1, "base")]))

    assert_rows(seeded.read(), [(1, "base"), (2, "added")])
    with pytest.raises(FileExistsError, match="already has rows"):
        unseeded.start_from(frame([(1, "base")]))


def test_precedence_overrides_write_order_without_directory_listing(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.delattr(filesystem, "list_names")
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], merge_width=3, precedence=["value"]
    )
    for value, expected in zip("bacab", "bbccc"):
        table.write(frame([(1, value)]))
        assert_rows(table.read(), [(1, expected)])
    with pytest.raises(ValueError, match="gap"):
        table.write(frame([]), version=9)


def test_publish_fails_if_target_directory_exists(spark, tmp_path):
    for name in ("pending", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        filesystem.publish(spark, f"{tmp_path}/pending", f"{tmp_path}/target")


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = materialize(frame([(1, "a")]), "test")
    assert all(uri.startswith(checkpoint_uri) for uri in materialized_df.inputFiles())
