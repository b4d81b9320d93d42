"""Fault injection helpers that simulate node loss by failing a job or its tasks at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillstream.folder import Folder
from tillstream.sinks.daily import DailyTable

# Every write in the library is committed by one of these methods.
_WRITE_METHODS = [(Folder, "rename_to"), (DailyTable, "insert")]


@contextmanager
def crash_after_writes(writes: int) -> Iterator[None]:
    """Inject and expect a crash right after ``writes`` writes, before that batch is checkpointed."""
    write_counter = count(1)

    def wrap_write(write_method):
        def write_and_count(*args):
            write_method(*args)
            if next(write_counter) == writes:
                raise OSError("made-up crash")

        return write_and_count

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        for cls, method_name in _WRITE_METHODS:
            patch.setattr(cls, method_name, wrap_write(getattr(cls, method_name)))
        yield


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)
