"""Test exam reports against hand-computed results. All student data is synthetic."""

import pytest

ANN = ("Ann", "a@b.org")
NAMESAKE = ("Ann", "a@b.org\n")
NOBODY = (None, None)
RESULTS = [
    (*ANN, "Math", 80, "Veldrania"),
    (*ANN, "Math", 80, "Veldrania"),
    (*ANN, "Law", 110, "Ostia"),
    (*NAMESAKE, "Math", 70, "Veldrania"),
    (*NAMESAKE, "Math", 90, None),
    (*NOBODY, "Math", -5, "veldrania"),
    (*NOBODY, None, None, None),
]
SUBJECTS = [("Math", True), ("Optics", True), ("Law", False), ("Logic", None)]
TRANSCRIPTS = [
    (*ANN, "Law", 1, 110.0, 90.0, 110.0, 1),
    (*ANN, "Math", 2, 80.0, 90.0, 63.0, 1),
    (*NAMESAKE, "Math", 2, 80.0, 80.0, 63.0, 1),
    (*NOBODY, "Math", 1, -5.0, -5.0, 63.0, 3),
    (*NOBODY, None, 0, None, -5.0, None, None),
]


@pytest.fixture
def expect(given):
    return given(student_scores=RESULTS, subjects=SUBJECTS)


def test_descriptions_render_nulls_and_keep_duplicates(given):
    line = "name: Ann, email: a@b.org, subject: Math, score: 80"
    given(student_scores=[*RESULTS[:2], RESULTS[-1]])(
        "student_descriptions",
        [(line,), (line,), ("name: null, email: null, subject: null, score: null",)],
    )


def test_email_with_trailing_newline_is_invalid(expect):
    expect(
        "student_email_check",
        [(*ANN, 3, True), (*NAMESAKE, 2, False), (*NOBODY, 2, False)],
    )


def test_same_name_students_are_distinct_and_country_is_case_sensitive(expect):
    expect("student_names_in_country", [("Ann",), ("Ann",)])
    expect("student_names_in_country", [(None,)], country="veldrania")
    totals = [("Veldrania", 2), ("Ostia", 1), ("veldrania", 1), (None, 2)]
    expect("student_totals_by_country", totals)
    expect("student_totals_by_country", totals[:1], country="Veldrania")


def test_averages_include_retakes_and_out_of_range_scores(expect):
    students = [(*ANN, 3, 90.0), (*NAMESAKE, 2, 80.0), (*NOBODY, 1, -5.0)]
    expect("student_average_score", students)
    expect("student_average_score", students[:2], student_name="Ann")
    expect("student_average_score", students[:1], student_name="Ann", email="a@b.org")
    subjects = [("Math", 5, 5, 63.0), ("Law", 1, 1, 110.0), (None, 1, 0, None)]
    expect("subject_average_score", subjects)
    expect("subject_average_score", subjects[:1], subject_name="Math")


def test_stem_subject_without_results_is_included(expect):
    expect("stem_subject_results", [("Math", 3, 63.0, 80.0), ("Optics", 0, None, None)])


def test_top_students_break_ties_by_score_count_then_name(given):
    scores = [
        ("Zoe", 90),
        ("Zoe", 90),
        (None, 90),
        ("al", 90),
        ("Bo", 90),
        ("Cy", 91),
        ("Di", 89),
    ]
    ranked = [
        ("Cy", 1, 91.0),
        ("Zoe", 2, 90.0),
        ("Bo", 1, 90.0),
        ("al", 1, 90.0),
        (None, 1, 90.0),
    ]
    given(student_scores=[(name, "e", "Art", score, None) for name, score in scores])(
        "subject_top_students",
        [
            ("Art", rank, name, "e", *rest)
            for rank, (name, *rest) in enumerate(ranked, 1)
        ],
    )


@pytest.mark.parametrize(
    ("asked", "rows"),
    [
        ({}, TRANSCRIPTS),
        ({"student_name": "Ann", "email": "a@b.org\n"}, TRANSCRIPTS[2:3]),
        ({"subject_name": "Math"}, TRANSCRIPTS[1:4]),
        ({"country": "Ostia"}, TRANSCRIPTS[:2]),
        ({"country": "veldrania"}, TRANSCRIPTS[3:]),
    ],
)
def test_transcript_ties_share_rank_and_filters_do_not_change_metrics(
    expect, asked, rows
):
    expect("student_transcripts", rows, **asked)
