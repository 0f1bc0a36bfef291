"""Inject a failure at a chosen table write to simulate losing the cluster."""

from contextlib import contextmanager

import pytest

from playlake.sources.tables import Table

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_at(table_path: str, after_writing: bool = False):
    """Fail the write to the table whose path ends in `table_path` and assert that the block raises."""
    original_write = Table._write

    def write_with_failure(table, *args):
        is_target = table.path.endswith(table_path)
        if after_writing or not is_target:
            original_write(table, *args)
        if is_target:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "_write", write_with_failure)
        yield
