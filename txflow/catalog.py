"""Catalog of named queries that run against a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.cards import queries as cards
from txflow.plans.files import queries as files
from txflow.plans.registers import queries as registers
from txflow.plans.retail import queries as retail
from txflow.plans.statuses import queries as statuses
from txflow.plans.students import queries as students
from txflow.plans.taxi import queries as taxi
from txflow.plans.text import queries as text
from txflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            cards,
            files,
            registers,
            retail,
            statuses,
            students,
            taxi,
            text,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
