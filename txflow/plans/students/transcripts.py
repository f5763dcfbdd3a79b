"""Transcripts: each student's average score and rank per subject."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, try_divide

from txflow.operators.joins import lookup, null_safe_join_condition
from txflow.operators.running import with_running_total
from txflow.plans.students.reports import STUDENT_KEY, matching
from txflow.storage.tables import SnapshotTable
from txflow.storage.workspace import materialize

TRANSCRIPT_SCHEMA = (
    "student_name string, email string, subject_name string, scored bigint, avg_score double, "
    "student_avg double, subject_avg double, place bigint"
)


def write_transcripts(
    results: DataFrame,
    output: str,
    student_name: str | None = None,
    email: str | None = None,
    subject_name: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Write ``<output>/transcripts``, optionally filtered by student, subject or country.

    The country filter selects students with any result from that country. Averages and ranks are
    always computed over all results, before filtering.
    """
    transcripts = matching(
        build_transcripts(results),
        student_name=student_name,
        email=email,
        subject_name=subject_name,
    )
    if country is not None:
        students = matching(results, country=country).select(*STUDENT_KEY).distinct()
        transcripts = transcripts.join(
            students,
            null_safe_join_condition(transcripts, students, STUDENT_KEY),
            "left_semi",
        )
    table = SnapshotTable(
        results.sparkSession, f"{output}/transcripts", TRANSCRIPT_SCHEMA
    )
    return table.replace(transcripts)


def build_transcripts(results: DataFrame) -> DataFrame:
    """Compute the average score and rank (`place`) per student and subject.

    Each row also includes the student's and the subject's overall averages. Tied students share a
    rank, and students with no score get a null rank. Ranks come from a running count of students
    per average score, which avoids sorting an entire subject in one task.
    """
    # Encode keys as JSON: skew-safe joins take a single key column, and nulls must match.
    join_keys = {
        "subject": to_json(struct("subject_name")),
        "standing": to_json(struct("subject_name", "avg_score")),
    }
    scores = materialize(
        results.groupBy(*STUDENT_KEY, "subject_name")
        .agg(count("score").alias("scored"), F.sum("score").alias("points"))
        .withColumn("avg_score", try_divide("points", "scored"))
        .withColumns(join_keys),
        "subject-results",
    )
    subject_avgs = scores.groupBy("subject").agg(
        try_divide(F.sum("points"), F.sum("scored"))
    )
    subject_avgs = materialize(subject_avgs.toDF("subject", "subject_avg"), "subjects")
    tie_counts = (
        scores.dropna(subset="avg_score").groupBy(*join_keys, "avg_score").count()
    )
    ranks = with_running_total(tie_counts, ["subject"], "avg_score", "count")
    ranks = materialize(
        ranks.selectExpr("standing", "total - running + 1 AS place"), "places"
    )

    window = Window.partitionBy(*STUDENT_KEY)
    student_avg = try_divide(F.sum("points").over(window), F.sum("scored").over(window))
    scores = lookup(
        scores.withColumn("student_avg", student_avg), subject_avgs, "subject"
    )
    return lookup(scores, ranks, "standing").drop("points", *join_keys)
