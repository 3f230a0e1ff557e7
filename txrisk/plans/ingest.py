"""Ingest delivered CSV files into bronze. Each load attempt gets its own batch and run.

Pending files are processed together in Spark. Loads are idempotent: a file is skipped if its path,
size and modification time match a successful run, and partial output from a failed attempt is
deleted before the retry. As a result, every line is written exactly once to either bronze or
quarantine, and a batch is immutable once downstream jobs may have read it.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, fields
from datetime import datetime, timedelta
from itertools import batched, count
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row

from txrisk.clock import ID_GENERATOR, utc_now
from txrisk.errors import VerificationError
from txrisk.operators.keyed import last_per_key
from txrisk.operators.lines import (
    ACCOUNTS,
    TRANSACTIONS,
    Feed,
    inspect_files,
    parse_lines,
)
from txrisk.operators.runs import RUNNING, SUCCESS
from txrisk.operators.skew import Lookup
from txrisk.plans.audit import Run, audited, log_runs
from txrisk.runtime import run_concurrently, scratch_scope, stage
from txrisk.schemas import INGESTION_METADATA
from txrisk.sources import landing
from txrisk.sources.filesystem import safe_name
from txrisk.sources.landing import Delivery
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Limits the metadata rows (one per file) collected and broadcast in each pass.
FILES_PER_PASS = 5_000
PURGE_JOB = "purge_batches"
BATCH_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def load_transactions(warehouse: Warehouse, landing_dir: str) -> list[Run]:
    """Load pending transaction files from ``landing_dir`` and return their runs."""
    deliveries = landing.list_deliveries(warehouse.spark, landing_dir)
    return FeedLoader.for_transactions(warehouse).load(deliveries)


def load_accounts(warehouse: Warehouse, landing_dir: str) -> list[Run]:
    """Load pending account files from ``landing_dir`` and return their runs."""
    deliveries = landing.list_deliveries(warehouse.spark, landing_dir)
    return FeedLoader.for_accounts(warehouse).load(deliveries)


class FeedLoader:
    """Loads a feed's files into its bronze and quarantine tables."""

    def __init__(
        self, warehouse: Warehouse, feed: Feed, bronze: Table, quarantine: Table
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._feed = feed
        self.bronze = bronze.create()
        self.quarantine = quarantine.create()
        self.job_name = f"load_{feed.name}"

    @classmethod
    def for_transactions(cls, warehouse: Warehouse) -> FeedLoader:
        """Create a loader for the transactions feed."""
        tables = warehouse.raw_transactions, warehouse.transaction_quarantine
        return cls(warehouse, TRANSACTIONS, *tables)

    @classmethod
    def for_accounts(cls, warehouse: Warehouse) -> FeedLoader:
        """Create a loader for the accounts feed."""
        return cls(
            warehouse, ACCOUNTS, warehouse.raw_accounts, warehouse.account_quarantine
        )

    def load(self, deliveries: Sequence[Delivery], again: bool = False) -> list[Run]:
        """Load new and changed ``deliveries``. Set ``again`` to also reload successful ones.

        A file with missing header columns fails its own run without blocking the others.
        """
        finished_runs = []
        for chunk in batched(deliveries, FILES_PER_PASS):
            if runs := self.next_runs(chunk, again):
                paths = [run.file_path for run in runs]
                with scratch_scope(), audited(self._warehouse, self.job_name, *runs):
                    self._confirm(
                        self.store(landing.read_lines(self._spark, paths), runs), runs
                    )
                finished_runs += runs
        return finished_runs

    def next_runs(
        self, deliveries: Sequence[Delivery], again: bool = False
    ) -> list[Run]:
        """Create a run with a new batch ID for each pending delivery, logging skipped files."""
        now = utc_now()
        attempts, existing_ids = run_concurrently(
            self._spark,
            lambda: self._last_attempts(deliveries),
            lambda: self._batches_since(now),
        )
        self._discard(
            [attempt for attempt in attempts if attempt.run_status != SUCCESS]
        )
        loaded_batches = {
            (attempt.file_path, attempt.file_version): attempt.batch_id
            for attempt in attempts
            if attempt.run_status == SUCCESS and not again
        }
        runs, offsets = [], defaultdict(count)
        for delivery in deliveries:
            if batch_id := loaded_batches.get((delivery.path, delivery.version)):
                log.info(
                    "Skipped %s: unchanged since it was loaded as %s",
                    delivery.path,
                    batch_id,
                )
                continue
            stem = PurePosixPath(delivery.file_name).stem
            candidate_ids = (
                f"{stem}_{now + timedelta(seconds=offset):{BATCH_TIMESTAMP_FORMAT}}"
                for offset in offsets[stem]
            )
            runs.append(
                Run(
                    next(id_ for id_ in candidate_ids if id_ not in existing_ids),
                    *astuple(delivery),
                )
            )
        return runs

    def store(self, lines_df: DataFrame, runs: Sequence[Run]) -> dict[str, Row]:
        """Write valid lines to bronze and invalid lines to quarantine; return per-file metadata.

        IDs increase by file name and line number, so silver deduplication keeps the first
        occurrence.
        """
        file_info_df = inspect_files(lines_df, self._feed)
        info_by_file = {
            file_info.file_name: file_info for file_info in file_info_df.collect()
        }
        metadata_rows = [
            {
                **file_info.asDict(),
                "delivered_as": run.file_name,
                "batch_id": run.batch_id,
                "ingestion_timestamp": run.started_at,
                "id_base": ID_GENERATOR.reserve(file_info.last_line_no + 1),
            }
            for run in runs
            if (
                file_info := info_by_file.get(
                    landing.get_delivery_location(run.file_path)
                )
            )
        ]
        extra_columns = {
            "delivered_as": "string",
            **INGESTION_METADATA,
            "id_base": "bigint",
        }
        schema = dict(file_info_df.dtypes) | extra_columns
        metadata_lookup = Lookup.of_rows(
            self._spark, metadata_rows, schema, ["file_name"]
        )
        parsed_df = stage(
            parse_lines(lines_df, metadata_lookup, self._feed).selectExpr(
                "id_base + line_no AS id",
                *(field.column for field in self._feed.fields),
                *INGESTION_METADATA,
                "delivered_as AS file_name",
                "line_no",
                "if(reason IS NULL, NULL, line_text) AS line_text",
                "reason",
            )
        )
        run_concurrently(
            self._spark,
            lambda: self.bronze.replace_partitions(parsed_df.filter("reason IS NULL")),
            lambda: self.quarantine.replace_partitions(
                parsed_df.filter("reason IS NOT NULL")
            ),
        )
        return info_by_file

    def _confirm(self, info_by_file: Mapping[str, Row], runs: Sequence[Run]) -> None:
        """Reconcile bronze and quarantine row counts with each source file and finish its run."""
        bronze_counts, quarantine_counts = run_concurrently(
            self._spark,
            lambda: _count_rows_by_batch(self.bronze, runs),
            lambda: _count_rows_by_batch(self.quarantine, runs),
        )
        for run in runs:
            file_info = info_by_file.get(landing.get_delivery_location(run.file_path))
            run.rows_processed = run.rows_failed = (
                file_info.source_rows if file_info else 0
            )
            if file_info is None or not file_info.accepted:
                run.finish(
                    f"Missing columns: {file_info.missing_columns}"
                    if file_info
                    else "Empty file"
                )
                log.warning("Rejected %s. %s", run.file_name, run.error_message)
                continue
            run.rows_failed = quarantine_counts.get(run.batch_id, 0)
            rows_written = bronze_counts.get(run.batch_id, 0) + run.rows_failed
            if rows_written != file_info.source_rows:
                raise VerificationError(
                    f"{run.batch_id} has {rows_written} of {file_info.source_rows} lines."
                )
            run.finish()
            log.info(
                "Loaded %s: %d lines, %d quarantined",
                run.batch_id,
                rows_written,
                run.rows_failed,
            )

    def _discard(self, attempts: Sequence[Run]) -> None:
        """Delete the output of unsuccessful attempts and mark interrupted ones as failed."""
        for table in (self.bronze, self.quarantine):
            table.empty_partitions(
                [safe_name(attempt.batch_id) for attempt in attempts]
            )
        interrupted = [attempt for attempt in attempts if attempt.run_status == RUNNING]
        for attempt in interrupted:
            attempt.finish("Stopped before its end")
        log_runs(self._warehouse, self.job_name, interrupted)

    def _last_attempts(self, deliveries: Sequence[Delivery]) -> list[Run]:
        """Return the latest run for each path, unless its batch has since been purged."""
        events = self._warehouse.run_events
        if not events.has_partition(self.job_name):
            return []
        path_rows = [{"file_path": delivery.path} for delivery in deliveries]
        path_lookup = Lookup.of_rows(
            self._spark, path_rows, {"file_path": "string"}, ["file_path"]
        )
        file_events_df = path_lookup.attach(
            events.read([self.job_name]), "event_id", "left_semi"
        )
        latest_df = last_per_key(file_events_df, ["file_path"], "event_id")
        if self._feed is TRANSACTIONS:
            latest_df = latest_df.join(
                events.read([PURGE_JOB]), "batch_id", "left_anti"
            )
        return [
            Run(*row)
            for row in latest_df.select(
                *(field.name for field in fields(Run))
            ).collect()
        ]

    def _batches_since(self, since: datetime) -> set[str]:
        """Return batch IDs dated ``since`` or later. New IDs add seconds to avoid collisions."""
        events = self._warehouse.run_events
        cutoff = f"{since:{BATCH_TIMESTAMP_FORMAT}}"
        if not events.has_partition(self.job_name):
            return set()
        recent_df = events.read([self.job_name]).filter(
            f"right(batch_id, {len(cutoff)}) >= '{cutoff}'"
        )
        return {row.batch_id for row in recent_df.select("batch_id").collect()}


def _count_rows_by_batch(table: Table, runs: Sequence[Run]) -> dict[str, int]:
    partitions = [safe_name(run.batch_id) for run in runs]
    return dict(table.read(partitions).groupBy("batch_id").count().collect())
