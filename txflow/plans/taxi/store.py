"""Trip storage with an insert-only merge for incoming trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    month,
    year,
)

from txflow.functions.numbers import finite_or_null, sum_or_zero
from txflow.operators.ranking import first_per_group
from txflow.records.trips import TRIP_SCHEMA, parse_trips
from txflow.sources.lines import read_lines
from txflow.storage.tables import AppendTable, read_output
from txflow.storage.workspace import materialize

NATURAL_KEY = [
    "pickup_time",
    "dropoff_time",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
]
STORED_SCHEMA = f"trip_id bigint, {TRIP_SCHEMA}, pickup_month int"

# Once IDs reach this value, generating higher ones risks bigint overflow.
_ID_OVERFLOW_THRESHOLD = 2**62


class TripStore:
    """An append-only trip table under `base_dir`, with a unique `trip_id` per row.

    The table is partitioned by `pickup_month` (``yyyyMM``), so a merge scans only the partitions
    that the incoming trips belong to.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = AppendTable(
            spark, f"{base_dir}/trips", STORED_SCHEMA, ["pickup_month"]
        )

    def start_from(self, initial_trips: DataFrame) -> None:
        """Run the one-time initial load. Not allowed after a merge into an empty store."""
        self.table.start_from(_with_pickup_month(initial_trips))

    def merge(self, input_path: str) -> DataFrame:
        """Insert trips whose natural key is not yet stored, keeping the first line per key.

        Returns the number of existing trips, inserted trips and skipped trip lines per pickup
        date, along with the revenue after the merge. The report scans the full table, but is
        evaluated lazily.
        """
        existing = self.table.read()
        parsed = parse_trips(read_lines(self.spark, input_path)).drop("line_text")
        incoming = materialize(_with_pickup_month(parsed), "offered-trips")
        new_trips = first_per_group(
            incoming, NATURAL_KEY, ["file_name", "line_no"]
        ).join(_get_existing_keys(existing, incoming), NATURAL_KEY, "left_anti")
        version = self.table.next_version()
        self.table.write(
            new_trips.withColumn("trip_id", _generate_trip_id(self.table)), version
        )
        return _build_merge_report(existing, self.table.read_version(version), incoming)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from ingest or merge output, falling back to a plain Parquet table."""
    return read_output(spark, path, "trips")


def _get_existing_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct stored keys for the incoming dates only, to minimize the shuffle."""
    # The collect and broadcast are bounded: there are fewer than four million possible dates.
    dates = incoming.select("pickup_month", _pickup_date()).distinct().toArrow()
    return (
        existing.filter(
            col("pickup_month").isin(dates["pickup_month"].unique().to_pylist())
        )
        .select(*NATURAL_KEY, _pickup_date())
        .join(
            broadcast(existing.sparkSession.createDataFrame(dates)),
            "pickup_date",
            "left_semi",
        )
        .select(*NATURAL_KEY)
        .distinct()
    )


def _generate_trip_id(table: AppendTable) -> Column:
    """Generate surrogate keys above the maximum ID, read from the latest non-empty version.

    If that maximum is negative or risks overflow, generate negative IDs below the table's minimum
    instead. Each task uses its own range, so the IDs have gaps but need no global sort.
    """
    offset = monotonically_increasing_id() + 1
    versions_desc = map(table.read_version, reversed(table.versions()))
    version_max_ids = (df.agg(F.max("trip_id")).first()[0] for df in versions_desc)
    max_id = next((trip_id for trip_id in version_max_ids if trip_id is not None), 0)
    if 0 <= max_id < _ID_OVERFLOW_THRESHOLD:
        return max_id + offset
    (min_id,) = table.read().agg(F.min("trip_id")).first()
    return min(min_id, 0) - offset


def _build_merge_report(
    existing: DataFrame, inserted: DataFrame, incoming: DataFrame
) -> DataFrame:
    def tag_rows(df: DataFrame, kind: str, revenue: Column) -> DataFrame:
        return df.select(
            _pickup_date(), lit(kind).alias("kind"), revenue.alias("revenue")
        )

    def count_rows(kind: str) -> Column:
        return count_if(col("kind") == kind)

    tagged = (
        tag_rows(existing, "stored", finite_or_null("total_amount"))
        .union(tag_rows(inserted, "inserted", finite_or_null("total_amount")))
        .union(tag_rows(incoming, "offered", lit(0.0)))
    )
    return tagged.groupBy("pickup_date").agg(
        count_rows("stored").alias("stored_trips"),
        count_rows("inserted").alias("inserted_trips"),
        (count_rows("offered") - count_rows("inserted")).alias("skipped_lines"),
        sum_or_zero("revenue").alias("revenue"),
    )


def _with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "pickup_month", year("pickup_time") * 100 + month("pickup_time")
    )


def _pickup_date() -> Column:
    return col("pickup_time").cast("date").alias("pickup_date")
