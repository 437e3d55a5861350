"""Fault injection for simulating a job failure during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from crosstally.sources.warehouse import Warehouse, distinct_dates
from crosstally.tables import Table


@contextmanager
def crash_while_replacing(victim: Table) -> Iterator[None]:
    """Inject and expect a crash between deleting old partitions and writing their replacements."""
    replace_partitions = Warehouse.replace_partitions

    def replace_with_failure(warehouse, table, df, emptied=()):
        if table.name != victim.name:
            return replace_partitions(warehouse, table, df, emptied)
        dates = distinct_dates(df, table.partition_by)
        replace_partitions(warehouse, table, df.limit(0), emptied=dates)
        raise OSError("simulated crash")

    with mock.patch.object(Warehouse, "replace_partitions", replace_with_failure):
        with pytest.raises(Exception, match="simulated crash"):
            yield
