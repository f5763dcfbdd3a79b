"""Map-side combining to reduce key skew before stateful operators that lack partial aggregation."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def map_side_combine(
    rows: DataFrame, order_by: Sequence[str] = (), **aggregations: str
) -> DataFrame:
    """Pre-aggregate each Arrow batch, grouping by all columns not named in `aggregations`.

    The named columns are aggregated with ``sum``, ``min``, ``max``, or ``last`` (sorted by
    `order_by`). There is no shuffle or state, so a key may still appear once per Arrow batch.
    """
    columns = rows.columns
    group_cols = [name for name in columns if name not in aggregations]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            if order_by:
                table = table.sort_by([(name, "ascending") for name in order_by])
            aggregated = table.group_by(group_cols, use_threads=False).aggregate(
                list(aggregations.items())
            )
            renames = {
                f"{name}_{agg_func}": name for name, agg_func in aggregations.items()
            }
            yield from aggregated.rename_columns(renames).select(columns).to_batches()

    return rows.mapInArrow(combine, ", ".join(map(" ".join, rows.dtypes)))
