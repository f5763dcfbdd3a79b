"""Count-Min sketches (Cormode and Muthukrishnan, 2005) stored as tables of counters.

Spark's ``count_min_sketch`` returns a binary value that no SQL function can read. Storing one row
per non-empty counter lets a sketch be built and merged by aggregation and queried with a join.
One table can hold many sketches, keyed by the `by` columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, posexplode, xxhash64

COUNTER_KEY = ["width", "depth", "level", "bucket"]
COUNTER_SCHEMA = "width int, depth int, level int, bucket int, count bigint"


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: `depth` hash functions with `width` counters each."""

    width: int
    depth: int

    @classmethod
    def for_error(cls, max_error: float, failure_rate: float = 0.005) -> "CountMin":
        """Size a sketch to overestimate by at most `max_error` times the total count.

        An estimate exceeds this bound with probability at most `failure_rate`. Counts are never
        underestimated.
        """
        if not (0 < max_error < 1 and 0 < failure_rate < 1):
            raise ValueError("max_error and failure_rate must lie between 0 and 1")
        return cls(math.ceil(math.e / max_error), math.ceil(-math.log(failure_rate)))

    @classmethod
    def of(cls, counters: DataFrame) -> "CountMin | None":
        """Read the sketch dimensions from stored counters, or return None if there are none."""
        shape = counters.select("width", "depth").first()
        return cls(*shape) if shape else None

    def require_shape_of(self, counters: DataFrame) -> None:
        """Raise if the stored counters have different dimensions, as merging would be invalid."""
        if CountMin.of(counters) not in (None, self):
            raise ValueError("the stored sketches were built for another max_error")

    def build(
        self, counts: DataFrame, item_cols: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Build sketches from rows that each represent `count` occurrences of an item."""
        increments = counts.select(*by, "count", self._counters_of(item_cols))
        shape = {"width": lit(self.width), "depth": lit(self.depth)}
        return merge_sketches(increments.withColumns(shape), by)

    def estimate(
        self,
        counters: DataFrame,
        items: DataFrame,
        item_cols: Sequence[str],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a frequency `estimate` for each distinct sketch key and item in `items`."""
        probes = (
            items.select(*by, *item_cols)
            .distinct()
            .select("*", self._counters_of(item_cols))
        )
        return (
            probes.join(counters, [*by, "level", "bucket"], "left")
            .groupBy(*by, *item_cols)
            .agg(F.min(coalesce("count", lit(0))).alias("estimate"))
        )

    def _counters_of(self, item_cols: Sequence[str]) -> Column:
        hashes = [xxhash64(lit(level), *item_cols) for level in range(self.depth)]
        buckets = [pmod(value, lit(self.width)).cast("int") for value in hashes]
        return posexplode(array(*buckets)).alias("level", "bucket")


def merge_sketches(counters: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Merge sketches with the same `by` key, in any order. All must have the same dimensions."""
    return counters.groupBy(*by, *COUNTER_KEY).agg(F.sum("count").alias("count"))


def sketch_totals(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each sketch's exact `total`. One level suffices, as each counts every occurrence."""
    first_level = counters.filter(col("level") == 0)
    return first_level.groupBy(*by).agg(coalesce(F.sum("count"), lit(0)).alias("total"))
