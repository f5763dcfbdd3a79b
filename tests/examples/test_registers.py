"""Test employee, dog and credit score reports against hand-computed results on synthetic rows."""


def test_credit_lookups_distinguish_null_scores_from_unknown_applicants(given):
    expect = given(
        credit_scores=[(1, 600), (2, 599), (3, None), (4, 850)],
        credit_requests=[(7, 1), (7, 1), (7, 2), (7, None), (8, 3), (8, 9)],
    )
    expect("credit_list_average", [(7, 4, 3, 1799 / 3), (8, 2, 0, None)])
    expect(
        "credit_check",
        [
            (1, 600, "passed"),
            (2, 599, "failed"),
            (3, None, "no_score"),
            (9, None, "unknown"),
        ],
    )


def test_employees_sort_by_code_point_with_nulls_last(given):
    sorted_rows = [
        (" z", 30, None),
        ("Ann", 30, 5),
        ("Ann", 30, 5),
        ("Ann", None, 5),
        ("Ｚ", 20, 0),
        ("\U0001d4b5", 20, 2**31 - 1),
        (None, 20, 5),
    ]
    expect = given(employees=sorted_rows[::-1])
    expect(
        "employees_default_order",
        [(rank, *row) for rank, row in enumerate(sorted_rows, 1)],
    )
    by_salary = [sorted_rows[index] for index in (5, 1, 2, 3, 6, 4, 0)]
    expect(
        "employees_by_salary", [(rank, *row) for rank, row in enumerate(by_salary, 1)]
    )


def test_dog_with_null_age_counts_toward_sample_size(given):
    dogs = [(99, "Rex", 12, True), (-1, "Rex", 50, None), (0, "Rex", 50, False)]
    dogs += [
        (1, "Rex", None, True),
        *[(dog_id, "Rex", 2, True) for dog_id in range(2, 11)],
    ]
    expect = given(dogs=dogs)
    samples = [(10, 10, 2.0, 11), (1000, 11, 3.0, 11), (100_000, 11, 3.0, 11)]
    expect("healthy_dog_average_age", samples)
    expect("healthy_dog_average_age", [(1, 1, None, 11)], sample_sizes=(1,))
