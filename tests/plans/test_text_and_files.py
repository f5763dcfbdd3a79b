"""Tests for the text file jobs and the word frequency sketch."""

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows, assert_sketch_estimates, write_files
from txflow.plans.files.reports import count_characters
from txflow.plans.text.queries import word_frequency_sketch
from txflow.plans.text.words import count_words_in_files
from txflow.sources.tables import read_table


def test_word_counts_are_written_as_text_without_overwriting(spark, tmp_path):
    files = {
        "a.txt": "Hello, hello world!\r\n\n***\n",
        "b.txt": " WORLD_1 world\r\xc9tion",
    }
    input_dir = write_files(tmp_path / "texts", files)
    counts = count_words_in_files(spark, input_dir, f"{tmp_path}/counts")

    expected = {"": 3, "hello": 2, "tion": 1, "world": 2, "world_1": 1}
    assert_rows(counts.drop("output_line"), expected.items())
    output = "".join(part.read_text() for part in (tmp_path / "counts").glob("part-*"))
    assert sorted(output.split()) == [
        f"({word},{count})" for word, count in expected.items()
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        count_words_in_files(spark, input_dir, f"{tmp_path}/counts")


def test_count_characters_distinguishes_missing_from_empty_files(spark, tmp_path):
    files = {
        "a b+%20[1].txt": "\N{BOM}one \r\n\n\U0001f600\rtwo",
        "empty.txt": "",
        "parts/1.txt": "ab\n",
        "parts/2.txt": "c\n",
        "unasked.txt": "x",
    }
    write_files(tmp_path, files)
    expected = {
        "a b+%20[1].txt": (True, 4, 8),
        "empty.txt": (True, 0, 0),
        "parts": (True, 2, 3),
        "parts/1.txt": (True, 1, 2),
        "missing/none.txt": (False, None, None),
    }
    paths = [f"{tmp_path}/{name}" for name in expected]
    rows = [(path, *stats) for path, stats in zip(paths, expected.values())]
    assert_rows(count_characters(spark, paths * 2), rows)


def test_unreadable_files_get_null_counts_without_failing_job(spark, tmp_path):
    # broken.gz is intentionally not a valid gzip file.
    unreadable = ["_notes.txt", ".hidden.txt", "t 10:00.txt", "broken.gz"]
    nested = {
        "tree/a.txt": "ab\n",
        "tree/sub/deep/b.txt": "cdef\n",
        "tree/_SUCCESS": "",
    }
    write_files(tmp_path, nested | dict.fromkeys(unreadable, "text\n"))
    expected = {"tree": (2, 6), "tree/sub/": (1, 4)} | dict.fromkeys(
        unreadable, (None, None)
    )
    rows = [(f"{tmp_path}/{name}", True, *stats) for name, stats in expected.items()]
    assert_rows(count_characters(spark, [row[0] for row in rows]), rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "hostile"])
def test_word_frequency_estimates_are_within_error_bound(spark, folder_of, tables):
    def count_words(table):
        texts = (
            read_table(spark, folder_of(tables), table)
            .select("text")
            .dropna()
            .collect()
        )
        return Counter(
            w.lower() for (text,) in texts for w in re.findall(r"\w+", text, re.ASCII)
        )

    expected = count_words("documents")
    rows = word_frequency_sketch(spark, folder_of(tables)).collect()
    assert sorted(row.word for row in rows) == sorted(count_words("benchmark"))
    assert {row.total_words for row in rows} == {expected.total()}
    assert_sketch_estimates(
        [(count, expected[word], total) for word, count, total in rows], 0.0001
    )
