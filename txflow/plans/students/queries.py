"""Exam queries on the `student_scores` and `subjects` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.students import reports
from txflow.plans.students.transcripts import write_transcripts
from txflow.sources.tables import read_table
from txflow.storage.workspace import make_work_folder


def student_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each exam result as one line of text."""
    return reports.format_results(_read_results(spark, data_dir))


def student_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each student's email address."""
    return reports.validate_emails(_read_results(spark, data_dir))


def student_names_in_country(
    spark: SparkSession, data_dir: str, country: str = "Veldrania"
) -> DataFrame:
    """Return the names of students from `country`."""
    return reports.names_in_country(_read_results(spark, data_dir), country)


def student_totals_by_country(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Count students per country, optionally filtered to one country."""
    return reports.count_students_by_country(
        _read_results(spark, data_dir, country=country)
    )


def student_average_score(
    spark: SparkSession,
    data_dir: str,
    student_name: str | None = None,
    email: str | None = None,
) -> DataFrame:
    """Return the average score per student, optionally filtered by name and email."""
    results = _read_results(spark, data_dir, student_name=student_name, email=email)
    return reports.average_by_student(results)


def student_transcripts(
    spark: SparkSession,
    data_dir: str,
    student_name: str | None = None,
    email: str | None = None,
    subject_name: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Write and return each student's average score and rank per subject, with optional filters."""
    results = _read_results(spark, data_dir)
    output = make_work_folder(spark, "transcripts")
    return write_transcripts(
        results, output, student_name, email, subject_name, country
    )


def subject_average_score(
    spark: SparkSession, data_dir: str, subject_name: str | None = None
) -> DataFrame:
    """Return the average score per subject, optionally filtered to one subject."""
    return reports.average_by_subject(
        _read_results(spark, data_dir, subject_name=subject_name)
    )


def subject_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five students per subject."""
    return reports.top_students(_read_results(spark, data_dir))


def stem_subject_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student counts and score statistics for STEM subjects."""
    subjects = reports.filter_stem_subjects(read_table(spark, data_dir, "subjects"))
    return reports.summarize_subjects(subjects, _read_results(spark, data_dir))


def _read_results(spark: SparkSession, data_dir: str, **asked: str | None) -> DataFrame:
    return reports.matching(read_table(spark, data_dir, "student_scores"), **asked)
