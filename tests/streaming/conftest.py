"""Fault injection fixture for streaming job tests."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from txflow.storage import filesystem
from txflow.streaming.runner import monitor_queries


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a job to completion, injecting a crash after every commit to a table or topic.

    Each crash leaves a micro-batch partially or fully written but not committed to the checkpoint,
    so the restarted job must replay it.
    """
    original_publish = filesystem.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise InterruptedError("crashed on purpose")

    def run(start_job):
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "publish", publish_and_crash)
            for crash_count in count():
                try:
                    monitor_queries(start_job())
                    break
                except StreamingQueryException as exc:
                    assert "crashed on purpose" in str(exc)
        assert crash_count > 0

    return run
