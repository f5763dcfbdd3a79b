"""Writing micro-batches to result tables exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.storage.keyed import KeyedTable
from txflow.storage.tables import VersionedTable
from txflow.storage.workspace import cached
from txflow.streaming.runner import BatchHandler


def make_table_sink(table: VersionedTable) -> BatchHandler:
    """A handler that stores each micro-batch as one version of `table`."""
    return partial(store, table)


def store(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Commit the rows of a micro-batch, unless an earlier attempt did.

    A replayed batch is still computed, because that is what saves the query's state.
    """
    if table.has_version(batch_id):
        rows.write.format("noop").mode("append").save()
    else:
        table.write(rows, batch_id)


def add_to(table: KeyedTable, subtotals: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's subtotals, one row per key, to the totals that `table` holds."""
    sums = [
        F.sum(name).alias(name) for name in subtotals.columns if name not in table.key
    ]
    with cached(subtotals):
        held = table.lookup(subtotals.select(*table.key), before=batch_id)
        store(
            table, held.unionByName(subtotals).groupBy(*table.key).agg(*sums), batch_id
        )
