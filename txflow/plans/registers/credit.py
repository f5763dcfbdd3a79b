"""Credit score lookups for requested applicants. One join replaces a service call per applicant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from txflow.operators.joins import lookup

PASS_MARK = 600


def average_score_by_list(requests_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute the entry count, scored entry count and mean score per request.

    An applicant listed more than once is counted once per entry.
    """
    return (
        lookup(requests_df, scores_df, "applicant_id")
        .groupBy("request_id")
        .agg(
            count("*").alias("entries"),
            count("score").alias("scored"),
            avg("score").alias("avg_score"),
        )
    )


def check_applicants(
    requests_df: DataFrame, scores_df: DataFrame, pass_mark: int = PASS_MARK
) -> DataFrame:
    """Classify each requested applicant as ``passed``, ``failed``, ``no_score`` or ``unknown``.

    Applicants are deduplicated first, so neither side of the join has a hot key.
    """
    applicants_df = requests_df.select("applicant_id").dropna().distinct()
    outcome = (
        when(col("known").isNull(), "unknown")
        .when(col("score").isNull(), "no_score")
        .when(col("score") >= pass_mark, "passed")
        .otherwise("failed")
    )
    joined_df = applicants_df.join(
        scores_df.withColumn("known", lit(True)), "applicant_id", "left"
    )
    return joined_df.select("applicant_id", "score", outcome.alias("outcome"))
