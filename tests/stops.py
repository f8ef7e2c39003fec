"""Simulate a job crash by injecting a failure after a specific table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.schemas import TableSpec
from tillhouse.storage.table import Table


@contextmanager
def stopped_after_writing(spec: TableSpec, write: str) -> Iterator[None]:
    """Inject a failure after the first ``write`` call on a table and assert that the block raises.

    ``spec`` identifies the table and ``write`` names the ``Table`` method, such as "append".
    """
    original_write = getattr(Table, write)

    def write_and_fail(table: Table, *args):
        result = original_write(table, *args)
        if table.spec == spec:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, write, write_and_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
