"""Record formats for the three raw feeds, shared by batch and streaming jobs.

Each parser preserves every input row and adds the typed fields and a rejection `reason`, which is
null for valid records. Accepted and rejected row counts therefore always sum to the input count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

HIGH_VALUE_THRESHOLD = 100.0


def is_accepted() -> Column:
    """Return a predicate that is true for parsed rows with no rejection reason."""
    return col("reason").isNull()
