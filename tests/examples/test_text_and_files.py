"""Test text, file and status reports against hand-computed results."""

from tests.made_up import make_trip_line
from txflow.plans.statuses.publish import DEFAULT_TOPIC
from txflow.records.retail import HEADER


def test_chars_are_counted_and_tie_broken_by_code_point(given):
    expect = given(documents=list(enumerate(["😀😀aA \nbé", "zz", "zz", "", None])))
    counts = [
        (ord(c), c, n) for c, n in [("z", 4), ("😀", 2), *[(c, 1) for c in "\n Aabé"]]
    ]
    expect("char_counts", counts)
    expect("top_chars", counts[:3], count=3)
    first_doc_rows = [(0, rank, c, n) for rank, (_, c, n) in enumerate(counts[1:6], 1)]
    expect("top_chars_per_document", [*first_doc_rows, (1, 1, "z", 2), (2, 1, "z", 2)])


def test_top_chars_handles_many_short_texts_and_one_very_long_text(given):
    texts = [*["ab"] * 9000, "x" * 3_000_000 + "y"]
    expected = [
        (doc_id, *row) for doc_id in range(9000) for row in [(1, "a", 1), (2, "b", 1)]
    ]
    expected += [(9000, 1, "x", 3_000_000), (9000, 2, "y", 1)]
    given(documents=list(enumerate(texts)))("top_chars_per_document", expected)


def test_top_words_are_limited_to_twenty_and_report_share_of_all_words(given):
    letters = "abcdefghijklmnopqrstuvwx"
    english = [("en", 1, "x", 2, 0.08)] + [
        ("en", i + 2, letters[i], 1, 0.04) for i in range(19)
    ]
    given(
        documents=[(1, " ".join(letters), "en"), (2, "X", "en"), (3, "caféA_1", None)]
    )(
        "top_words_by_language",
        [*english, (None, 1, "a_1", 1, 0.5), (None, 2, "caf", 1, 0.5)],
    )


def test_load_audit_classifies_lines_as_accepted_header_or_rejected(given):
    retail = ["﻿" + HEADER, "C1,15-Jan-14,98", "", HEADER, HEADER + " "]
    taxi = [make_trip_line("2024-03-10 02:30:00"), " VendorID ,pickup"]
    given(
        retail_lines=[("a.csv", *line) for line in enumerate(retail, 1)],
        taxi_lines=[("a.csv", *line) for line in enumerate(taxi, 1)],
    )(
        "file_load_audit",
        [("retail", "a.csv", 5, 1, 2, 2, 3), ("taxi", "a.csv", 2, 1, 1, 0, None)],
    )


def test_preview_returns_first_five_lines_by_line_number(given):
    lines = [("long", line_no, "") for line_no in (100, 9, 8, 3, 2, 1)] + [
        ("short", 1, " x ")
    ]
    long_preview = [
        ("long", rank, line_no, "") for rank, line_no in enumerate((1, 2, 3, 8, 9), 1)
    ]
    given(taxi_lines=lines)("file_first_lines", [*long_preview, ("short", 1, 1, " x ")])


def test_non_null_statuses_are_published_verbatim(given):
    events = [(1, "view"), (1, "view"), (2, "View"), (3, ""), (4, None)]
    published = [("view", 2), ("View", 1), ("", 1)]
    given(events=events)(
        "status_event_publish", [(*row, DEFAULT_TOPIC) for row in published]
    )
