"""Run incremental loads that share a control table. A failed load does not block the others."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmill.plans.incremental.loads import IncrementalLoad, LoadResult
from salesmill.plans.incremental.marks import ControlColumns, StoredMarks
from salesmill.sources.stored import StoredTable
from salesmill.sources.tables import DataFrameTable

logger = logging.getLogger(__name__)

FAILED = "failed"
EMPTY = "empty"
LOADED = "loaded"


@dataclass(frozen=True)
class PlannedLoad:
    """A load definition, keyed by ``name`` in the control table. Its source is opened lazily."""

    name: str
    open_source: Callable[[], DataFrame]
    target: StoredTable
    key: str
    stamp: str


@dataclass(frozen=True)
class LoadReport:
    """The outcome of one load: ``FAILED`` (with its ``error``), ``EMPTY`` or ``LOADED``."""

    name: str
    outcome: str
    result: LoadResult
    error: Exception | None = None


def run_loads(
    loads: Sequence[PlannedLoad],
    control_table: StoredTable,
    columns: ControlColumns = ControlColumns(),
) -> list[LoadReport]:
    """Append each source's pending slice, dropping exact duplicates, and advance its watermark.

    A failed load leaves its watermark unchanged, so the next run picks up the missed rows.
    """
    watermarks = StoredMarks(control_table, columns)
    reports = []
    for load in loads:
        try:
            source = DataFrameTable(load.open_source().distinct())
            load_args = load.name, load.key, load.stamp
            result = IncrementalLoad(
                source, load.target, watermarks, *load_args
            ).append()
        except Exception as error:
            logger.error("%s failed and keeps its mark: %s", load.name, error)
            watermark = watermarks.lookup(load.name)
            reports.append(
                LoadReport(load.name, FAILED, LoadResult(watermark, watermark), error)
            )
        else:
            reports.append(
                LoadReport(load.name, LOADED if result.slice_rows else EMPTY, result)
            )
    return reports
