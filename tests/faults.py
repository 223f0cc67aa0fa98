"""Fault injection helpers for jobs and their Spark tasks."""

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tallyroll.storage import files
from tallyroll.storage.versions import COMMITTED_MARKER

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_before(marker, skip=0):
    """Inject and expect a failure on creating a marker whose path matches the `marker` regex, after `skip` matches."""
    original_create_marker = files.create_marker
    remaining_skips = iter([True] * skip)

    def create_or_fail(spark, path):
        if re.search(marker, path) and not next(remaining_skips, False):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_create_marker(spark, path)

    with patch.object(files, "create_marker", create_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def fail_before_commit(folder_name="", skip=0):
    """Inject and expect a failure after data is written under `folder_name` but before it is committed."""
    return stopped_before(f"{re.escape(folder_name)}.*{COMMITTED_MARKER}$", skip)


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files so that the enclosed code fails if it reads any of them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def with_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it has consumed all its input."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost for the test")

    return df.mapInArrow(fail_on_first_attempt, df.schema)
