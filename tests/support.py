"""Shared test helpers for Spark session setup, test data paths and row assertions."""

import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from txflow.session import SESSION_SETTINGS


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a time zone with DST gaps, which must not affect any result."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``. The ``odd`` dataset is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_path = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not data_path.exists():
        pytest.skip("there is no folder of odd rows")
    return str(data_path)


def run_sql(data_path: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with the Parquet tables in ``data_path`` registered as views."""
    conn = duckdb.connect()
    for table in Path(data_path).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        conn.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn.execute(sql)


def assert_matches_sql(result_df: DataFrame, data_path: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    expected = run_sql(data_path, sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall())


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_heavy_hitters(
    rows: list[tuple], exact_counts: dict, min_share: float, max_error: float
) -> None:
    """Assert that (item, estimate, total) rows list each heavy hitter once, within error bounds."""
    total = sum(exact_counts.values())
    items = [item for item, _, _ in rows]
    assert len(items) == len(set(items))
    assert set(items) >= {
        item for item, count in exact_counts.items() if count >= min_share * total
    }
    for item, estimate, reported_total in rows:
        assert reported_total == total
        assert (min_share - max_error) * total <= exact_counts[item]
        assert exact_counts[item] <= estimate <= exact_counts[item] + max_error * total


def assert_sketch_estimates(rows: list[tuple], max_error: float) -> None:
    """Assert no (estimate, exact, total) row undercounts and at most 1% exceed the error bound."""
    assert all(estimate >= exact for estimate, exact, _ in rows)
    violations = sum(
        estimate > exact + max_error * total for estimate, exact, total in rows
    )
    assert violations <= math.ceil(len(rows) / 100)


def power_iteration(edges: list[tuple], damping: float) -> dict[int, float]:
    """Compute reference PageRank scores from (source, target, weight) edges."""
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = dict.fromkeys(nodes, 0)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(250):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write UTF-8 text files, preserving line endings, and return the directory path."""
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first so that rounding error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
