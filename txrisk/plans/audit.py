"""Audit logging and merge tracking for monitoring and resuming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from txrisk.clock import ID_GENERATOR, utc_now
from txrisk.operators.runs import (
    EVENT_ORDER,
    FAILED,
    RUNNING,
    SUCCESS,
    get_current_runs,
)
from txrisk.runtime import create_metadata_df
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse

Input = TypeVar("Input")


@dataclass
class Run:
    """Audit record for one job run. ``rows_processed`` includes ``rows_failed``."""

    batch_id: str | None = None
    file_name: str | None = None
    file_path: str | None = None
    file_version: str | None = None
    run_id: int = field(default_factory=ID_GENERATOR.reserve)
    run_status: str = RUNNING
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    rows_processed: int | None = None
    rows_failed: int | None = None
    error_message: str | None = None

    def finish(self, error: str | None = None) -> None:
        """Set the finish time and mark the run successful, or failed if ``error`` is given."""
        self.run_status = SUCCESS if error is None else FAILED
        self.finished_at, self.error_message = utc_now(), error


def log_runs(warehouse: Warehouse, job_name: str, runs: Iterable[Run]) -> None:
    """Append the current state of ``runs`` to the event log."""
    if events := [{"event_id": ID_GENERATOR.reserve(), **asdict(run)} for run in runs]:
        warehouse.run_events.record(events, partition=job_name)


@contextmanager
def audited(warehouse: Warehouse, job_name: str, *runs: Run) -> Iterator[None]:
    """Log start and end events for ``runs`` around a block.

    Runs the block leaves unfinished are marked successful, or failed with its error if it raises.
    """
    log_runs(warehouse, job_name, runs)
    error_message = None
    try:
        yield
    except BaseException as error:
        error_message = f"{type(error).__name__}: {error}"
        raise
    finally:
        for run in runs:
            if run.run_status == RUNNING:
                run.finish(error_message)
        log_runs(warehouse, job_name, runs)


def merge_run_events(warehouse: Warehouse, events_df: DataFrame) -> None:
    """Upsert any subset of the event log into the audit table, which has one row per run."""
    warehouse.run_audit.upsert(get_current_runs(events_df), keep_greatest=EVENT_ORDER)


@dataclass(frozen=True)
class MergeLog:
    """Tracks which inputs (bronze batches or silver loads) an incremental job has merged."""

    log: Table
    job_name: str

    def pending(self, inputs: Sequence[Input]) -> list[Input]:
        """Return the unmerged ``inputs``. Only these are collected, never the full log."""
        if not self.log.has_partition(self.job_name):
            return list(inputs)
        input_rows = [{"input": str(input_id)} for input_id in inputs]
        inputs_df = create_metadata_df(self.log.spark, input_rows, {"input": "string"})
        pending_rows = inputs_df.join(
            self.log.read([self.job_name]), "input", "left_anti"
        ).collect()
        pending_ids = {row.input for row in pending_rows}
        return [input_id for input_id in inputs if str(input_id) in pending_ids]

    def record(self, inputs: Sequence[Input]) -> None:
        """Mark ``inputs`` as merged."""
        entries = [
            {"input": str(input_id), "merged_at": utc_now()} for input_id in inputs
        ]
        self.log.record(entries, partition=self.job_name)
