"""Incremental refresh of persisted monthly totals from new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from txflow.functions.clock import month_start
from txflow.plans.retail.reports import monthly_totals
from txflow.records import is_accepted
from txflow.records.retail import parse_clean
from txflow.sources.lines import read_file_names, read_new_lines
from txflow.storage.tables import AppendTable, SnapshotTable

_METRIC_COLUMNS = ["purchases", "added_purchases", "total_amount"]
_MONTH_SCHEMA = (
    "month_start date, purchases bigint, added_purchases bigint, total_amount double"
)


class MonthlySummary:
    """Monthly counts and totals stored in one directory, with a log of processed files.

    A refresh first commits each new file's monthly aggregates to ``files``; that single commit
    marks the file as processed. Version n of ``months`` is then version n - 1 plus version n of
    ``files``. If a run stops between the two commits, the next run completes the refresh, so each
    file is counted exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.months = SnapshotTable(spark, f"{base_dir}/months", _MONTH_SCHEMA)
        self.files = AppendTable(
            spark, f"{base_dir}/files", f"file_name string, {_MONTH_SCHEMA}"
        )

    def start_from(self, purchases: DataFrame) -> None:
        """Initialize the summary once from stored purchases. Fails if files were added first."""
        self._catch_up()
        self.months.start_from(
            monthly_totals(purchases).withColumn("added_purchases", lit(0))
        )

    def add_files(self, input_path: str) -> DataFrame:
        """Merge valid lines from unprocessed files into the summary, regardless of their month.

        Files are identified by name. Returns the `file_name` of those skipped as already processed.
        """
        self._catch_up()
        processed_files = self.files.read().select("file_name").distinct()
        parsed = parse_clean(read_new_lines(self.spark, input_path, processed_files))
        # Headers and rejected lines get a null month, so files with no purchases are logged too.
        month = when(is_accepted(), month_start(col("trans_date")))
        file_totals = parsed.groupBy("file_name", month.alias("month_start")).agg(
            count_if(is_accepted()).alias("purchases"),
            count_if(is_accepted()).alias("added_purchases"),
            F.sum(when(is_accepted(), col("tran_amount"))).alias("total_amount"),
        )
        self.files.write(file_totals, self.months.next_version())
        self._catch_up()
        return read_file_names(self.spark, input_path).join(
            processed_files, "file_name", "left_semi"
        )

    def read(self) -> DataFrame:
        """Return the monthly totals and average amounts."""
        avg_amount = col("total_amount") / col("purchases")
        return self.months.read().withColumn("avg_amount", avg_amount)

    def _catch_up(self) -> None:
        version = self.months.next_version()
        if self.files.has_version(version):
            pending = (
                self.files.read_version(version)
                .drop("file_name")
                .dropna(subset="month_start")
            )
            sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
            merged = (
                self.months.read()
                .unionByName(pending)
                .groupBy("month_start")
                .agg(*sums)
            )
            self.months.write(merged, version)
