"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

# Streaming jobs rebuild the same plans for every micro-batch. Disable Python call-site capture for
# expressions, and enlarge the codegen cache so that evictions do not force recompilation.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(job_name: str) -> SparkSession:
    """Get or create the SparkSession for a job.

    Master, memory and other settings come from ``spark-submit``. When launched with plain
    ``python``, the job runs on all local cores.
    """
    builder = SparkSession.builder.appName(f"txflow {job_name}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
