"""Materialize and cache intermediate data in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txflow import settings
from txflow.storage import filesystem

# By default a cached DataFrame keeps all shuffle partitions, so even a small batch writes one file
# per partition. It is also compressed, which is not worth the cost for only two or three reads.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def make_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared checkpoint directory that is deleted on application exit."""
    return filesystem.make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"txflow-{label}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes partition-dependent values and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{make_work_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lineage is kept, so lost partitions are recomputed."""
    spark = rows.sparkSession
    with settings.applied(
        spark, settings.get_unset_defaults(spark, _TEMP_CACHE_SETTINGS)
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(settings.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if settings.is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {settings.CHECKPOINT_DIR} to a folder that all executors can reach"
    )
