"""Tests for reading directories of text files with line numbers."""

import gzip

import pytest

from tests.support import assert_rows, write_files
from txflow.sources.lines import read_lines, read_new_lines


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    variable_length_lines = [f"line {number}" * (number % 4) for number in range(500)]
    lines = {
        "large.csv": [*variable_length_lines, "x" * 3000, "end"],
        "a b+%20[1].csv": ["", "only"],
        "small.csv": ["one", "one"],
    }
    write_files(tmp_path, {name: "\r\n".join(texts) for name, texts in lines.items()})
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"first\rsecond\n"))
    lines["packed.csv.gz"] = ["first", "second"]

    expected = [
        (name, *line) for name, texts in lines.items() for line in enumerate(texts, 1)
    ]
    lines_df = read_lines(spark, str(tmp_path))
    assert_rows(lines_df, expected)
    assert_rows(
        lines_df.filter("file_name = 'large.csv' and line_text = 'end'"),
        [expected[501]],
    )


def test_line_numbers_are_stable_when_parallelism_decreases(spark, configure, tmp_path):
    spark.conf.unset("spark.sql.files.minPartitionNum")
    configure(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.leafNodeDefaultParallelism": 9,
        }
    )
    texts = [f"line {number}" for number in range(300)]
    lines_df = read_lines(spark, write_files(tmp_path, {"a.csv": "\n".join(texts)}))
    configure({"spark.sql.leafNodeDefaultParallelism": 2})
    assert_rows(lines_df.drop("file_name"), enumerate(texts, 1))


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    write_files(tmp_path, {"monday/sales.csv": "a", "tuesday/sales.csv": "b"})
    with pytest.raises(ValueError, match="sales.csv"):
        read_lines(spark, f"{tmp_path}/*")


def test_already_processed_files_are_not_opened(spark, tmp_path):
    # The processed file is intentionally not valid gzip, so reading it would fail.
    input_dir = write_files(
        tmp_path, {"old 1.csv.gz": "not gzip", "new [2] 50%.csv": "a\nb"}
    )
    processed_files = spark.createDataFrame([("old 1.csv.gz",)], "file_name string")
    expected = [("new [2] 50%.csv", 1, "a"), ("new [2] 50%.csv", 2, "b")]
    assert_rows(read_new_lines(spark, input_dir, processed_files), expected)
