"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barlab.sources.workspace import Workspace


@contextmanager
def stopped_at(name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the named table is written, and expect the job to raise."""
    original_write = Workspace.write

    def failing_write(
        workspace: Workspace, table_name: str, df: DataFrame
    ) -> DataFrame:
        if not table_name.startswith(name):
            return original_write(workspace, table_name, df)
        if after_writing:
            original_write(workspace, table_name, df)
        raise RuntimeError("staged stop")

    with patch.object(Workspace, "write", failing_write), pytest.raises(
        Exception, match="staged stop"
    ):
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
