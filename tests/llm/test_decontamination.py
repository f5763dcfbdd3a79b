"""Tests for benchmark decontamination using synthetic benchmark items."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows
from txflow.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEMS = [
    (2, "one two three four five", "Bright Idea"),
    (10, "three four five six", None),
    (10, "three four five six", None),
    (3, None, "?!"),
    (None, "nameless", ""),
]
OPTIONS = {"window_words": 3, "item_text_cols": ["question", "answer"]}


def make_benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id long, question string, answer string")
    return with_conflicting_columns(df)


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 50], ids=["one automaton", "several"]
)
def test_match_spans_map_to_original_text(spark, automaton_bytes):
    cases = [
        ("Ça 😀: ONE,  two\nthree! x", 6, 3, ["2"], ["ONE,  two\nthree"]),
        (
            "two three four five six seven",
            6,
            5,
            ["10", "2"],
            ["two three four five six"],
        ),
        (
            "bright idea four five six é nameless",
            7,
            6,
            ["10", "2"],
            ["bright idea four five six", "nameless"],
        ),
        ("someone two three, five bright ideas", 6, 0, [], []),
        ("one two threeé", 3, 0, [], []),
        ("x " * 200_000 + "bright_idea", 200_002, 2, ["2"], ["bright_idea"]),
        (None, 0, 0, [], []),
    ]
    docs = make_documents(spark, [case[0] for case in cases])
    items = make_benchmark(spark, BENCHMARK_ITEMS)
    result = collect_by_id(
        find_contamination(docs, items, automaton_bytes=automaton_bytes, **OPTIONS)
    )
    for doc_id, (text, *expected) in enumerate(cases):
        row = result[doc_id]
        assert [
            *row[1:4],
            [text[span.start : span.end] for span in row.spans],
        ] == expected


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 50], ids=["one automaton", "several"]
)
def test_drop_contaminated_preserves_columns_duplicates_and_null_ids(
    spark, automaton_bytes
):
    docs = make_documents(
        spark, ["four five six", "nameless", "ok", "ok", None], ids=[1, 2, 3, 3, None]
    )
    items = make_benchmark(spark, BENCHMARK_ITEMS)
    clean_docs = drop_contaminated(
        docs, items, automaton_bytes=automaton_bytes, **OPTIONS
    )
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id"), [(3,), (3,), (None,)])


def test_empty_benchmark_or_documents(spark):
    result = find_contamination(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, []), **OPTIONS
    )
    assert [row.n_hit for row in result.collect()] == [0] * len(EDGE_CASE_TEXTS)
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS), **OPTIONS
    ).isEmpty()
