"""Reports on exam results.

Students are keyed by name and email, using exact, null-safe comparison. Retakes and out-of-range
scores are included like any other result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    concat_ws,
    count,
    desc,
    lit,
)

from txflow.functions.text import EMAIL, is_email, to_string_null_safe
from txflow.operators.joins import skew_safe_semi_join
from txflow.operators.median import exact_median, count_values
from txflow.operators.ranking import top_per_group

STUDENT_KEY = ["student_name", "email"]


def matching(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter to each named column, skipping filters whose value is None."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def format_results(results: DataFrame) -> DataFrame:
    """Format each result as ``name: ..., email: ..., subject: ..., score: ...``."""
    labels = {
        "name": "student_name",
        "email": "email",
        "subject": "subject_name",
        "score": "score",
    }
    parts = [
        concat(lit(f"{label}: "), to_string_null_safe(col(name)))
        for label, name in labels.items()
    ]
    return results.select(concat_ws(", ", *parts).alias("description"))


def validate_emails(results: DataFrame, pattern: str = EMAIL) -> DataFrame:
    """Return each student's result count and an email validity flag."""
    students = results.groupBy(*STUDENT_KEY).agg(count("*").alias("results"))
    return students.withColumn("is_valid", is_email(col("email"), pattern))


def names_in_country(results: DataFrame, country: str) -> DataFrame:
    """Return the name of each distinct student with a result in `country`; names may repeat."""
    return (
        results.filter(col("country") == country)
        .select(*STUDENT_KEY)
        .distinct()
        .drop("email")
    )


def count_students_by_country(results: DataFrame) -> DataFrame:
    """Return exact distinct student counts per country. A student may count in several."""
    return _count_students_by(results, "country")


def average_by_subject(results: DataFrame) -> DataFrame:
    """Return the result count, non-null score count and average score per subject."""
    return results.groupBy("subject_name").agg(
        count("*").alias("results"), *_score_aggregates()
    )


def average_by_student(results: DataFrame) -> DataFrame:
    """Return the non-null score count and average score per student, across all subjects."""
    return results.groupBy(*STUDENT_KEY).agg(*_score_aggregates())


def top_students(results: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top students per subject by average score, breaking ties by higher score count."""
    averages = (
        results.dropna(subset=["subject_name", "score"])
        .groupBy("subject_name", *STUDENT_KEY)
        .agg(*_score_aggregates())
    )
    order_by = [desc("avg_score"), desc("scored"), *map(asc_nulls_last, STUDENT_KEY)]
    ranked = top_per_group(averages, ["subject_name"], order_by, limit)
    return ranked.select("subject_name", "place", *STUDENT_KEY, "scored", "avg_score")


def filter_stem_subjects(subjects: DataFrame) -> DataFrame:
    """Return the names of subjects classified as STEM."""
    return subjects.filter(col("is_stem")).select("subject_name")


def summarize_subjects(subjects: DataFrame, results: DataFrame) -> DataFrame:
    """Return each subject's student count, average and exact median score, even without results."""
    join_key = "subject_name"
    matched = skew_safe_semi_join(results, subjects)
    student_counts = _count_students_by(matched, join_key)
    avg_score = (F.sum(col("score") * col("count")) / F.sum("count")).alias("avg_score")
    score_stats = exact_median(
        count_values(matched, [join_key], "score"), [join_key], "score", avg_score
    )
    return (
        subjects.join(student_counts, join_key, "left")
        .join(score_stats, join_key, "left")
        .select(join_key, "students", "avg_score", col("median").alias("median_score"))
        .fillna({"students": 0})
    )


def _count_students_by(results: DataFrame, group_col: str) -> DataFrame:
    """Count distinct students per group.

    Deduplicating on the group and full student key first spreads skewed groups across tasks.
    """
    students = results.select(group_col, *STUDENT_KEY).distinct()
    return students.groupBy(group_col).agg(count("*").alias("students"))


def _score_aggregates() -> list[Column]:
    return [count("score").alias("scored"), avg("score").alias("avg_score")]
