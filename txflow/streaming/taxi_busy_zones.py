"""Daily top pickup zones, estimated with one Count-Min sketch per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, to_date
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.count_min import (
    COUNTER_KEY,
    COUNTER_SCHEMA,
    CountMin,
    merge_sketches,
    sketch_totals,
)
from txflow.operators.ranking import top_per_group
from txflow.records.trips import parse_trips
from txflow.sources.lines import LandingFolder
from txflow.storage.keyed import KeyedTable, LookupKeys
from txflow.storage.workspace import cached
from txflow.streaming.runner import CONTINUOUSLY, TriggerConfig, start_query

TOP_ZONES_SCHEMA = "pickup_date date, place int, pu_location_id int, estimated_trips bigint, day_trips bigint"

_DAY_KEY = ["pickup_date"]
_ZONE_KEY = ["pu_location_id"]


def start(
    spark: SparkSession,
    source: LandingFolder,
    output: str,
    schedule: TriggerConfig = CONTINUOUSLY,
    max_error: float = 0.01,
    places: int = 10,
) -> StreamingQuery:
    """Maintain daily sketches in ``<output>/sketches`` and top zones in ``<output>/leaders``.

    No other state is kept. After each batch, its zones and the existing top zones for the same
    days are re-ranked by their updated estimates. Estimates never decrease, so a zone that missed
    the top ranks as of its latest trip cannot have a true count above any top zone's estimate.
    """
    sketches = KeyedTable(
        spark,
        f"{output}/sketches",
        f"pickup_date date, {COUNTER_SCHEMA}",
        _DAY_KEY + COUNTER_KEY,
    )
    top_zones = _get_top_zones_table(spark, output)
    count_min = CountMin.for_error(max_error)
    count_min.require_shape_of(sketches.read())

    def update_top_zones(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.groupBy(*_DAY_KEY, *_ZONE_KEY).count()) as counts:
            day_keys = LookupKeys(counts.select(*_DAY_KEY))
            counters = count_min.build(counts, _ZONE_KEY, _DAY_KEY).union(
                sketches.lookup(day_keys, batch_id)
            )
            sketches.write(merge_sketches(counters, _DAY_KEY), batch_id)
            candidates = top_zones.lookup(day_keys, batch_id).unionByName(counts, True)
            ranked = _rank_zones(
                count_min, sketches.read_version(batch_id), candidates, places
            )
            top_zones.write(ranked, batch_id)

    pickups = parse_trips(source.stream(spark)).withColumn(
        "pickup_date", to_date("pickup_time")
    )
    return start_query(
        pickups.select(*_DAY_KEY, *_ZONE_KEY), update_top_zones, output, schedule
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the current top zones for each day, with the day's exact trip count."""
    return _get_top_zones_table(spark, output).read()


def _rank_zones(
    count_min: CountMin, counters: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    estimates = count_min.estimate(counters, candidates, _ZONE_KEY, _DAY_KEY)
    return (
        top_per_group(estimates, _DAY_KEY, [desc("estimate"), *_ZONE_KEY], places)
        .join(sketch_totals(counters, _DAY_KEY), _DAY_KEY)
        .withColumnsRenamed({"estimate": "estimated_trips", "total": "day_trips"})
    )


def _get_top_zones_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/leaders", TOP_ZONES_SCHEMA, [*_DAY_KEY, "place"]
    )
