"""Fixtures for a shared Spark session, temporary config overrides and synthetic datasets."""

from contextlib import ExitStack

import pytest

from tests import made_up
from tests.support import data_dir, start_session
from txflow import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings.applied(spark, overrides))


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths: no broadcasts, single-task groups or partition coalescing."""
    configure(
        {
            settings.BROADCAST_LIMIT: "-1",
            settings.TASK_VALUE_LIMIT: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Map a dataset name to its directory. Only ``hostile`` and ``empty`` are generated here."""
    generated_dirs = {
        "hostile": made_up.write_tables(
            tmp_path_factory.mktemp("hostile"), made_up.generate_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda name: generated_dirs.get(name) or data_dir(name)
